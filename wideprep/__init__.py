"""Profile wide, labelled tables and prepare them for machine learning on Spark.

Sub-packages:

* ``functions`` - column expressions for cell tests and value text.
* ``operators`` - profiling, column selection and feature-vector operators.
* ``sources`` - text and CSV readers, CSV/JSON/LIBSVM writers, stage storage.
* ``plans`` - the end-to-end jobs and named queries built from the above.
* ``streaming`` - incremental versions of the profile and scoring jobs.
"""

__version__ = "0.1.0"
