-- One event per id, where the topic's last replaces the store's latest.
WITH target AS (
    SELECT {{event_columns}} FROM stored_locations
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY written_at DESC, "timestamp" DESC, latitude DESC, longitude DESC, elevation DESC,
                 speed DESC, direction DESC, device_id DESC, vehicle_type DESC) = 1
), source AS (
    SELECT {{event_columns}} FROM ({{message_events}})
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY message_time DESC, partition DESC, "offset" DESC) = 1
)
SELECT *, 'kept' AS action FROM target ANTI JOIN source USING (id)
UNION ALL
SELECT *, 'inserted' FROM source ANTI JOIN target USING (id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM source INTERSECT FROM target)
UNION ALL
SELECT *, 'updated' FROM (FROM source EXCEPT FROM target) SEMI JOIN target USING (id)
