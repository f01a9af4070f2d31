-- with cleansed
-- The current version of each listing.
listings AS (
    SELECT * FROM cleansed
    WHERE list_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY list_id ORDER BY timestamp_iso DESC NULLS LAST, record_no DESC) = 1
)
