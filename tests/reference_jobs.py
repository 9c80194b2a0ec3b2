"""The jobs that have reference SQL, by name."""

from floorgraph.plans import drawings, logs, stored_graphs

JOBS = {
    "stored_graph_nodes": stored_graphs.stored_graph_nodes,
    "stored_graph_edges": stored_graphs.stored_graph_edges,
    "node_counts": stored_graphs.node_counts,
    "edge_counts": stored_graphs.edge_counts,
    "average_degree": stored_graphs.average_degree,
    "graph_density": stored_graphs.graph_density,
    "degree_centrality": stored_graphs.degree_centrality,
    "edge_travel_times": stored_graphs.edge_travel_times,
    "integer_travel_times": stored_graphs.integer_travel_times,
    "link_lengths": stored_graphs.link_lengths,
    "shortest_path_distances": stored_graphs.shortest_path_distances,
    "total_travel_times": stored_graphs.total_travel_times,
    "site_room_to_room": stored_graphs.site_room_to_room,
    "site_all_to_room": stored_graphs.site_all_to_room,
    "site_all_to_all": stored_graphs.site_all_to_all,
    "connected_components": stored_graphs.connected_components,
    "average_path_length": stored_graphs.average_path_length,
    "reach_within_cutoff": stored_graphs.reach_within_cutoff,
    "current_drawing_revisions": logs.current_drawing_revisions,
    "current_room_occupancy": logs.current_room_occupancy,
    "floor_layers": drawings.floor_layers,
    "feature_numbering": drawings.feature_numbering,
    "door_leaves": drawings.door_leaves,
    "corridor_labels": drawings.corridor_labels,
    "door_centres": drawings.door_centres,
    "door_probes": drawings.door_probes,
    "main_component": stored_graphs.main_component,
    "cleaned_site_room_to_room": stored_graphs.cleaned_site_room_to_room,
    "ranked_candidate_sites": stored_graphs.ranked_candidate_sites,
    "degree_connectivity": stored_graphs.degree_connectivity,
    "stored_graph_audit": stored_graphs.stored_graph_audit,
    "drawing_feature_summary": drawings.drawing_feature_summary,
    "revision_door_changes": drawings.revision_door_changes,
    "site_response_times": stored_graphs.site_response_times,
    "occupancy_weighted_site": stored_graphs.occupancy_weighted_site,
}
