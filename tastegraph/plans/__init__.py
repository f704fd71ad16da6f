"""Multi-step jobs that persist their stages: model building, rule mining,
held-out evaluation, user splits and delivery merges."""
