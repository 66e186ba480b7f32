-- Change events that arrived after a newer event of the same book.
WITH ev AS (SELECT *, CAST(row_time AS TIMESTAMPTZ) AS event_time FROM book_changes),
s AS (SELECT book_id, file_name, line_no, row_status, event_time,
             max(event_time) OVER (PARTITION BY book_id ORDER BY file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM ev)
SELECT * FROM s WHERE newest_before > event_time
