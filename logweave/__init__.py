"""logweave: Spark jobs over visitor logs, link graphs and Spark listener events.

The package is a set of functions from DataFrames to DataFrames, with readers
and stream runners at the edges, so the same transformations serve stored
tables, raw text exports and live streams.

Layout:
    sources    readers for the raw tables, raw text exports and message topics
    functions  column expressions (field picking, JSON event parsing, name folding)
    operators  reusable table operators (counting, top-k, anti joins, numbering,
               sketches, graph iterations)
    plans      the queries over visits, links and listener events
    streaming  snapshot publishing and the live forms of the listener and visit queries
    jobs       every query as a job of (spark, folder) for the command line
"""

__version__ = "0.1.0"
