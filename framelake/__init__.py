"""framelake: multi-camera video analytics on Spark.

Cameras, frames, detections and tracks are ordinary DataFrames. The package is split into

* ``sources``   - readers for registries, broker records, video segments and MOT files;
* ``functions`` - Column expressions (boxes, topic names, image headers);
* ``operators`` - DataFrame -> DataFrame steps (registry changes, NMS, matching, tracking, frames);
* ``plans``     - whole jobs over a folder of tables, each a function of ``(spark, data_dir)``;
* ``streaming`` - Structured Streaming versions of the ingest, routing, audit and tracking jobs.
"""

__version__ = "0.1.0"
