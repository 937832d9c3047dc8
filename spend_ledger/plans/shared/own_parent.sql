-- The reseller's own billing account.
SELECT 'F0A100-7C42D9-5E8B31'
