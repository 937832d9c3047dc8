-- The rows of `pairs`, which the including query defines, that surged. Growth is rounded in integers.
SELECT * EXCLUDE (base, latest), round(base, 2)::DOUBLE AS base_cost, round(latest, 2)::DOUBLE AS latest_cost,
       ((((latest - base) * 2000 + base) * 1000000)::HUGEINT // (base * 2000000)::HUGEINT) / 10 AS growth_pct
FROM pairs
WHERE base > 0 AND latest * 10 > base * 13
