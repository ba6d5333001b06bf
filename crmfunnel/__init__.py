"""Sales-funnel analytics and data-quality jobs for call-centre CRM exports, on Spark.

The library reads four raw CRM tables (sales reps, leads, calls and signed
contracts, every column text), types and cleans them, builds scorecards,
funnels and sales-cycle tables, audits the raw data and runs declarative
data-quality checks.  Every operator is a function from DataFrames to a
DataFrame made of Spark built-ins, so the same code runs on a laptop and on
a cluster; only the jobs in :mod:`crmfunnel.plans` and
:mod:`crmfunnel.streaming` write anything.
"""

__version__ = "0.1.0"
