"""playmart: a Spark-native listening-analytics warehouse.

It turns a music app's raw JSON event log and song catalogue into typed
staging tables, builds a star schema (one song-play fact, user, song, artist
and time dimensions), checks required columns, widths and keys, stores the
tables bucketed and sorted for star joins, and runs reports, streaming loads
and models over them. Everything is expressed with DataFrame and Spark SQL
operations so Catalyst plans it and the work scales out with the cluster.
"""

__all__ = ["specs", "session"]
