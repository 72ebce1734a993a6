"""Customer-retention analytics on Spark.

From raw exports of a subscription business (accounts, subscriptions, product
usage, support tickets, churn events) the library builds a point-in-time
feature table with one row per account, trains class-balanced logistic
regression and random forest models with Spark MLlib, and evaluates churn
scores (ROC, AUC, confusion matrices, threshold sweeps), all as distributed
DataFrame jobs.
"""

__version__ = "0.1.0"
