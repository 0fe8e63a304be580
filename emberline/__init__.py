"""emberline: sensor-stream monitoring and pickup clustering on Spark.

Two families of jobs, both written as DataFrame operators:

* sensor monitoring over a sharded record stream: payload parsing with a
  quarantine, hot-reading alerts, micro-batch accounting and the five hottest
  readings of every sliding window, in batch and as Structured Streaming;
* pickup clustering: CSV exports are typed, split 70/30, clustered with
  k-means and scored, and the scored pickups are counted by cluster and time.

Every operator takes and returns DataFrames; ``emberline.plans`` wires them
into jobs that read a folder of tables.
"""

__version__ = "0.1.0"
