"""cardwise: Spark-native account-portfolio analytics for banks and credit unions.

The library turns raw monthly deliveries from many institutions (account dumps, referral
and direct-mail lists, referral logs) into a cleaned account table, attributes accounts to
acquisition programmes, checks data quality and computes the portfolio reports: acquisition,
card activation, cohorts, personas, closures, interchange revenue and referrer influence.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from Spark's own
functions, so one job covers every institution (``client_id`` leads every grouping) and
Catalyst plans the whole pipeline.
"""

__version__ = "0.1.0"
