feed_documents AS (
    SELECT feed_seq, body, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM product_feed
)
