-- The training matrix with NaN and infinite features as null.
SELECT ticker, trade_date,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (ticker, trade_date, label)))
            THEN COLUMNS(* EXCLUDE (ticker, trade_date, label)) END
FROM feature_archive
