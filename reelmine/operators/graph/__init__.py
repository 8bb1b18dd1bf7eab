"""Connected components, shortest paths, betweenness and communities of undirected graphs.

``edges`` has one ``a < b`` row per edge. A community partition has one ``vertex, community`` row
per vertex, and each community is identified by its smallest vertex ID.
"""
