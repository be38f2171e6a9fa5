SELECT
    if(COLUMNS(* EXCLUDE gmt_modified) IN ('', 'nan', 'None', 'NaT', '\N'),
       NULL, COLUMNS(* EXCLUDE gmt_modified)),
    gmt_modified,
    TIMESTAMP '2025-06-25 23:00:00' AS updatetime
FROM channels
