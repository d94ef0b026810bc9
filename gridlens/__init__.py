"""gridlens: carbon intensity of electricity grids on Apache Spark.

Hourly generation readings per grid operator ("respondent") and fuel are merged
from archived API pulls and landed JSON pages into a raw table, multiplied by
per-fuel emission factors, and rolled up into hourly, daily and fuel-mix marts,
together with the data-quality checks that guard publishing.

Every operator is a plain ``DataFrame -> DataFrame`` function built from the
DataFrame API, so Catalyst plans, prunes and pushes down the whole chain.
"""

__version__ = "0.1.0"
