SELECT model_id, message_review_category AS review_category, count(*) AS reviews,
    count(*) FILTER (message_rating = 'like') AS likes,
    count(*) FILTER (message_rating = 'dislike') AS dislikes,
    count(*) FILTER (message_rating = '1_star') AS one_stars,
    count(*) FILTER (message_rating = '5_star') AS five_stars,
    avg((message_rating IN ('like', '5_star'))::INT) AS positive_share
FROM fct_messages
WHERE message_rating IS NOT NULL
GROUP BY ALL
