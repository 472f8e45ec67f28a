"""tickframe: PySpark jobs for daily market price series.

Quote files to clean bars, indicators and statistics, training sets, model
scoring and forecast evaluation, all as DataFrame operators over many series
at once. Jobs live in ``tickframe.plans``; operators in ``tickframe.operators``.
"""

__version__ = "0.1.0"
