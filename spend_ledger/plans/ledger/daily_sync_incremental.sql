SELECT * FROM (@daily_link_sync)
