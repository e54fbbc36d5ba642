SELECT
    row_number() OVER (ORDER BY line_no) - 1 AS row_index,
    *,
    make_timestamp(1000000 * if(epoch_seconds BETWEEN -62135596800 AND 253402300799, epoch_seconds, NULL)) AS rated_at
FROM ratings
