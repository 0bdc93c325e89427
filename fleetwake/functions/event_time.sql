-- The time in the column "timestamp", if it is real and written in the exact layout.
CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{6})?')
          AND "timestamp" NOT LIKE '0000%'
     THEN try_cast("timestamp" AS TIMESTAMP) END
