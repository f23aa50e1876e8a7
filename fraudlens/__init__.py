"""fraudlens: retail-bank transaction analytics and fraud monitoring on Spark.

The library reads the bank's raw feeds (customers, accounts, cards, merchants,
branches, transactions, logins, transfers, fraud alerts and labels), cleans and
validates them, computes business KPIs and detail views, and runs the fraud
rules and behavioural checks that flag suspicious accounts, cards and
customers. Every job is a function over Spark DataFrames, so Catalyst plans it
and the cluster runs it; nothing is collected to the driver.
"""

__version__ = "0.1.0"
