"""planmetrics: demographic and contract indicators of health-insurance operators on Spark.

From a beneficiary registry and a table of plans and their hospital providers,
the library computes age-band populations, elderly share, dependency ratio,
ageing index, mean age and contract-type mix for every operator (insurer) in
one scan of each input, plus ingestion, data-quality, network, trend and
streaming jobs around them. All functions take and return Spark DataFrames or
Columns; the caller owns the ``SparkSession``.
"""

__version__ = "0.1.0"
