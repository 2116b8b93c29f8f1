"""starling: a Spark-native warehouse builder for departmental shop feeds.

Feeds of mixed-format files are staged, cleaned with composable
``DataFrame -> DataFrame`` transforms, merged, profiled, and shaped into a
star schema of five dimensions and an order fact with deterministic
reference numbers.  Every step is a Spark plan: nothing passes whole through
the driver.
"""

__version__ = "0.1.0"
