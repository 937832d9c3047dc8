-- The reseller's own links in every complete listing.
SELECT * FROM (@snapshots_of_all_parents) WHERE parent_account_id = (@own_parent)
