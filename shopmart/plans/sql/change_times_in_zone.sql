-- Each order change at its time in Berlin.
SELECT DISTINCT change_id, order_id, timezone('Europe/Berlin', changed_at) AS changed_local,
       date_sub('minute', timezone('UTC', changed_at), changed_local)::INT AS offset_minutes,
       ordered_at
FROM order_changes
