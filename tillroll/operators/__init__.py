"""DataFrame -> DataFrame operators.  Each module groups one kind of work:

prepare   renaming, strict typing, cleaning, revenue, calendar, slicing, scale-up
quality   null profiles, summaries, histograms, data-quality gates
reports   grouped sales reports and top-n marts
windows   rankings, moving averages, running totals, growth, top-k per group
features  demand features, daily product series and their lag features
estimates the rule-based demand estimate and its error reports
modeling  label encoding, splits, regressors, metrics, model bundles, scoring
adhoc     read-only SQL over registered tables and the sample questions
service   counters, latencies and request statistics of the prediction service
"""
