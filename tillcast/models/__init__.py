"""Ridge and logistic regression models for daily sales.

:mod:`.pooled` fits a single model with MLlib, which the jobs save and load. MLlib runs several
Spark jobs per model, so :mod:`.ridge` and :mod:`.logistic` reach the same optimum in a single
pass when fitting many models: one per store, backtest fold or penalty.
"""
