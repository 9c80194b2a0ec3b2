"""Allow or block pages by their url.

Rules for hosts and paths decide first.  All other urls are judged by a
logistic regression on hashed character n-grams of host and path, trained from
a small table of labelled urls.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16
LENGTHS = (3, 4, 5)

#: Addresses made up for training: sites that are usually blocked, and harmless ones.
BLOCKED = """
casino-royal.example/en/12 best-casino.example/slots casino24.example/fr/7 win-casino.example/win online-casino.example/de/31
free-poker.example/tables poker-bets.example/en/odds sport-bets.example/es/8 free-bet.example/bonus bets24.example/de/90
cheap-viagra.example/buy pills-online.example/en/5 discount-pills.example/order cheap-meds.example/fr/41 diet-pills.example/es/2
cheap-pharmacy.example/pills adult-video.example/watch adult-chat.example/de/66 hot-adult.example/en/1 adult-films.example/xxx
xxx-movies.example/fr/3 sex-cams.example/live porn-tube.example/es/19 spam-mail.example/list spam-bot.example/en/77
link-farm.example/seo seo-farm.example/fr/54 click-farm.example/likes link-spam.example/de/6 comment-spam.example/es/38
ads-server.example/banner ads-click.example/en/83 ad-track.example/pixel track-ads.example/fr/20 popup-ads.example/de/9
user-track.example/id click-track.example/es/71 free-warez.example/crack keygen-crack.example/en/45 cracked-soft.example/free
phishing-login.example/bank payday-loans.example/fast quick-loans.example/de/13 replica-watch.example/cheap fake-watches.example/fr/62
"""
ALLOWED = """
city-library.example/en/12 news.example/2021/story.html bread-baker.example/recipes weather.example/fr/7 university.example/courses
museum.example/de/31 gardening.example/tips health-service.example/en/5 software-manual.example/es/8 encyclopedia.example/river
village-school.example/es/2 forum.example/thread/90 bicycle.example/de/90 travel-guide.example/paris soup-kitchen.example/fr/41
science-journal.example/issue theatre.example/en/1 mountain.example/hiking the-times.example/world parliament.example/de/66
photos.example/fr/3 music-lessons.example/piano hospital.example/visit birds.example/es/19 novel-books.example/en/77
railway.example/timetable savings-bank.example/fr/54 maps.example/region radio.example/de/6 chess-club.example/es/38
astronomy.example/stars orchestra.example/en/83 history.example/rome kitchen-table.example/fr/20 furniture.example/de/9
tennis.example/es/71 painting.example/oil ocean.example/en/45 northern-lights.example/sky grammar.example/verbs/3
teacher.example/de/13 cinema.example/fr/62 the-other-side.example/es/5 thinking.example/en/28 thursday-market.example/de/17
national-park.example/trails station.example/fr/33 nation.example/es/44 weaving.example/wool cathedral.example/en/59
thunder.example/de/21 heritage.example/fr/86 potter.example/clay winter-sports.example/es/64 harbour.example/en/97
farmers-union.example/milk free-library.example/de/52 open-university.example/fr/11 tracking-birds.example/en/6 the-band.example/es/30
the-thin-line.example/en/68 another-day.example/fr/75 the-end.example/de/88 athletics.example/es/16 truth-and-theory.example/en/23
mother-and-father.example/fr/48 thesis.example/de/35 the-hotel.example/es/57 there-and-back.example/en/92 ether.example/fr/14
"""


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both are empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_for(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null where none does.

    A rule is a verdict and a host with a path, such as ``example.org/en/``.
    It fits the host and all its subdomains if the path starts with the rule's.
    """
    rule = verdict = None
    for decision, place in sorted(rules, key=lambda r: -len(r[1])):
        own, slash, rest = place.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest)
        rule = F.when(fits, place) if rule is None else rule.when(fits, place)
        verdict = F.when(fits, decision) if verdict is None else verdict.when(fits, decision)
    nothing = F.lit(None).cast("string")
    return (nothing, nothing) if rule is None else (rule, verdict)


def features(host: str, path: str) -> np.ndarray:
    """Hashed character n-grams, those of host and path apart from each other."""
    out = {zlib.crc32(f"{part}{text[i:i + n]}".encode()) % FEATURES
           for part, text in (("h", f"^{host}$"), ("p", f"{path}$")) for n in LENGTHS for i in range(len(text) - n + 1)}
    return np.fromiter(out, np.int64, len(out))


def train(labelled: Sequence[tuple[str, str, int]], rounds: int = 300, decay: float = 0.01) -> np.ndarray:
    """Weights of the n-grams, and last the intercept, from (host, path, blocked) rows."""
    weights = np.zeros(FEATURES + 1)
    rows = [np.append(features(host, path), FEATURES) for host, path, _ in labelled]
    if not rows:
        return weights
    row, column = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
    scale = 1 / np.sqrt([len(r) for r in rows])
    wanted = np.array([blocked for *_, blocked in labelled], float)
    for _ in range(rounds):
        error = wanted - 1 / (1 + np.exp(-scale * np.bincount(row, weights[column], len(rows))))
        weights += 0.5 * (np.bincount(column, (scale * error)[row], FEATURES + 1) - decay * weights)
    return weights


def labelled_urls() -> list[tuple[str, str, int]]:
    """The built-in table of labelled addresses."""
    return [(host, slash + path, blocked) for blocked, table in ((1, BLOCKED), (0, ALLOWED))
            for host, slash, path in (place.partition("/") for place in table.split())]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = (), labelled: Sequence[tuple[str, str, int]] | None = None) -> DataFrame:
    """Allow or block every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.  ``score``
    is the regression's probability that the url should be blocked, also where
    a rule decides.  A url that is null or has no ``://`` has an empty host and
    path, and is allowed.
    """
    weights = train(labelled_urls() if labelled is None else labelled)

    @F.pandas_udf("double")
    def score(host: pd.Series, path: pd.Series) -> pd.Series:
        out = np.zeros(len(host))
        for i, (h, p) in enumerate(zip(host, path, strict=True)):
            if h or p:
                own = np.append(features(h, p), FEATURES)
                out[i] = 1 / (1 + np.exp(-weights[own].sum() / len(own) ** 0.5))
        return pd.Series(out)

    host, path = address(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    judged = judged.select("*", rule.alias("rule"), verdict.alias("by_rule"), score("host", "path").alias("score"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "by_rule", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score")
