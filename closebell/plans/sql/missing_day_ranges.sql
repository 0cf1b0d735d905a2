SELECT symbol, first_day, last_day, missing_days FROM {{history_holes}}
