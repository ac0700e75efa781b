FROM ${daily_metrics}
