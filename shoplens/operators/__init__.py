"""Analyses as lazy DataFrame-to-DataFrame functions over cleaned events.

cleaning   raw log to cleaned events; cleaning steps on their own; the SQL view
audience   profile, traffic, behaviour mix, stage funnels, daily activity
products   best sellers, penetration, repurchase, long tail, concentration, item conversion
purchases  hourly, daily and weekday patterns, purchase frequency, rankings, rollups
charts     datasets behind the report's charts
quality    data quality rules, rejected values, repeated rows, bot users
retention  activity profiles, cohorts, rolling actives, churn, recall, intervals
sequences  sessions, time-ordered funnels, view-to-purchase latency
baskets    co-purchase pairs, category affinity, item similarity, frequent itemsets
approx     sketches and samples: approximate distinct counts, quantiles, shares
models     user segments, repurchase propensity, item recommendations
intake     checks on delivered CSV files: quarantine, reconciliation, resent copies
"""
