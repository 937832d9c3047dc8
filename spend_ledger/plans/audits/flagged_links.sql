SELECT * FROM link_ledger WHERE billing_newly_started
