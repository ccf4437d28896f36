SELECT * FROM ({{theft_rolling_report}})
