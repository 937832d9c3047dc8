WITH hits AS (
  SELECT sub_account_id, 1 AS started FROM (@alert_billing_started)
  UNION ALL BY NAME SELECT sub_account_id, 1 AS zero_cost FROM (@alert_zero_cost)
  UNION ALL BY NAME SELECT sub_account_id, 1 AS never_billed FROM (@alert_never_billed)
  UNION ALL BY NAME SELECT sub_account_id, 1 AS project_surges FROM (@alert_project_surge)
  UNION ALL BY NAME SELECT sub_account_id, 1 AS subscription_surges FROM (@alert_subscription_surge))
SELECT sub_account_id, count(COLUMNS(* EXCLUDE (sub_account_id))) FROM hits GROUP BY sub_account_id
