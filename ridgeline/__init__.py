"""Peak and trough detection over ordered series on Spark.

``operators`` holds the DataFrame-to-DataFrame operators, ``sources`` the
readers and validators, ``plans`` the jobs over a tables folder, and
``streaming`` the Structured Streaming jobs.
"""
