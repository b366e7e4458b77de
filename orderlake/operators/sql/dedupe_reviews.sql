WITH typed_reviews AS (
    SELECT review_id, order_id, CASE WHEN regexp_full_match(trim(review_score), '[0-9]+') THEN try_cast(trim(review_score) AS INTEGER) END AS review_score, CASE WHEN regexp_full_match(trim(review_creation_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(review_creation_date), 4) <> '0000' THEN try_strptime(trim(review_creation_date), '%Y-%m-%d %H:%M:%S') END AS review_creation_date, CASE WHEN regexp_full_match(trim(review_answer_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND left(trim(review_answer_timestamp), 4) <> '0000' THEN try_strptime(trim(review_answer_timestamp), '%Y-%m-%d %H:%M:%S') END AS review_answer_timestamp
    FROM reviews
),
dedup AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC NULLS LAST,
                                     review_answer_timestamp DESC NULLS LAST, review_id ASC) AS rn
        FROM typed_reviews
    ) WHERE rn = 1
)
SELECT d.review_id, d.order_id, d.review_score, r.review_comment_title, r.review_comment_message,
       d.review_creation_date, d.review_answer_timestamp
FROM dedup d JOIN (SELECT DISTINCT ON (order_id, review_id) * FROM reviews) r USING (order_id, review_id)
