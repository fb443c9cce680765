"""hitparade: chart-entry analytics on Spark.

Parses delivered chart lines, counts title words, artists and titles, and
builds ranked reports and hit ratios with Spark DataFrame operators.
"""

__version__ = "0.1.0"
