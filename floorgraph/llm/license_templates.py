"""Wordings of common licence notices, by licence identifier."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:"""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

_GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _short(*names: str) -> tuple[str, ...]:
    """The usual one-line notices that name a licence."""
    return tuple(form.format(name) for name in names for form in (
        "Licensed under {}.", "Released under {}.", "This work is licensed under {}."))


def _creative_commons(kind: str, words: str) -> tuple[str, ...]:
    return _short(f"CC {kind} 4.0", f"a Creative Commons {words} 4.0 International License")


TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (_APACHE, *_short("the Apache License, Version 2.0", "the Apache License 2.0")),
    "BSD": (_BSD, *_short("the BSD License", "the 3-Clause BSD License", "the 2-Clause BSD License")),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "GPL-2.0": (_GPL.format(2), *_short("the GNU General Public License, version 2", "the GPL version 2")),
    "GPL-3.0": (_GPL.format(3), *_short("the GNU General Public License, version 3", "the GPL version 3")),
    "ISC": (_ISC, *_short("the ISC License")),
    "MIT": (_MIT, _MIT_WARRANTY, *_short("the MIT License")),
    "MPL-2.0": (_MPL, *_short("the Mozilla Public License 2.0")),
    "Unlicense": (_UNLICENSE, *_short("the Unlicense")),
}
