"""skysieve: close-approach screening and risk scoring of orbiting objects on Spark.

The package turns landed element-set text and delivered state vectors into a
validated catalog, a merged state table, screened and refined encounters with
geometry features, class-weighted tree models and time-ordered alerts. Every
stage is a DataFrame transformation, so Catalyst plans the work and the same
code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
