-- Each error of a monitored resource once.
SELECT * FROM (@log_lines) WHERE monitored AND severity IN ('ERROR', 'CRITICAL', 'ALERT', 'EMERGENCY')
