"""Plain SQL statements of the reports, for DuckDB over the same inputs.

They restate what each job returns in a second engine, with the default
RunParams written in, and serve as an independent check of the Spark plans.
Each assumes the inputs are registered as views under their table names.
"""

# The period's log: copies dropped, attempts ranked per product, channel decoded.
RANKED_CTE = """
dedup AS (
  SELECT * FROM submissions
  WHERE pt BETWEEN '2021-11-01' AND '2021-12-01'
  QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY pt) = 1
),
ranked AS (
  SELECT submission_id, pt,
         CAST(row_number() OVER (PARTITION BY goods_id
              ORDER BY create_time ASC NULLS FIRST, submission_id) AS INTEGER) AS rn,
         mall_id, goods_id, goods_name, cate_id,
         CASE src WHEN 0 THEN 'PC' WHEN 1 THEN 'OPEN_PLATFORM' WHEN 2 THEN 'MERCHANT_APP'
              ELSE 'OTHER' END AS channel,
         check_status, is_shop, create_time, sbmt_time, checked_time
  FROM dedup
),
excluded AS (
  SELECT DISTINCT mall_id FROM mall_flags
  WHERE pt = '2022-01-20' AND is_blk = 0 AND is_prom = 0
),
seq AS (
  SELECT r.* FROM ranked r
  WHERE NOT EXISTS (SELECT 1 FROM excluded e WHERE e.mall_id = r.mall_id)
)"""

LIFECYCLE_CTE = RANKED_CTE + """,
life AS (
  SELECT mall_id, goods_id,
         first(channel ORDER BY rn) AS fst_channel,
         first(is_shop ORDER BY rn) AS fst_is_shop,
         first(check_status ORDER BY rn) AS fst_check_status,
         first(sbmt_time ORDER BY rn) AS fst_sbmt_time,
         first(pt ORDER BY rn) AS fst_pt,
         first(checked_time ORDER BY rn) AS fst_checked_time,
         first(cate_id ORDER BY rn) AS fst_cate_id,
         first(goods_name ORDER BY rn) AS fst_goods_name,
         max(CASE WHEN rn = 2 THEN check_status END) AS scnd_check_status,
         last(check_status ORDER BY rn) AS lst_check_status,
         last(checked_time ORDER BY rn) AS lst_checked_time,
         CAST(max(rn) AS INTEGER) AS cnt
  FROM seq GROUP BY mall_id, goods_id
),
elig AS (
  SELECT * FROM life WHERE fst_channel <> 'OTHER' AND fst_is_shop = 0
)"""

ANCHORS_CTE = LIFECYCLE_CTE + """,
anchors AS (
  SELECT mall_id, fst_channel AS channel, goods_id, fst_goods_name AS goods_name,
         fst_cate_id AS cate_id, fst_checked_time AS checked_time
  FROM elig
  WHERE fst_check_status = 3 AND cnt = 1 AND fst_pt = '2021-11-01'
    AND CAST(CAST(make_timestamp(fst_checked_time * 1000000) AS DATE) AS VARCHAR) = '2021-11-01'
  QUALIFY row_number() OVER (PARTITION BY mall_id ORDER BY fst_checked_time, goods_id) = 1
)"""

STAGE_SEQUENCED_SUBMISSIONS = "WITH " + RANKED_CTE + " SELECT * FROM seq"

PRODUCT_LIFECYCLE = "WITH " + LIFECYCLE_CTE + " SELECT * FROM life"

ABANDONMENT_ANCHORS = "WITH " + ANCHORS_CTE + " SELECT * FROM anchors"

REVIEW_FUNNEL_REPORT = "WITH " + LIFECYCLE_CTE + """,
newm AS (
  SELECT DISTINCT mall_id FROM mall_profile
  WHERE pt = '2022-01-20'
    AND regexp_full_match(fst_aprvd_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
    AND try_strptime(fst_aprvd_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND substr(fst_aprvd_time, 1, 10) >= '2021-10-01'
),
sold AS (
  SELECT DISTINCT goods_id FROM goods_sales WHERE pt = '2022-01-20' AND ordr_crt_ordr_cnt_std > 0
),
base AS (
  SELECT e.*, CASE WHEN n.mall_id IS NOT NULL THEN 'NEW' ELSE 'OLD' END AS merchant_type,
         s.goods_id IS NOT NULL AS sold, fst_channel AS channel
  FROM elig e LEFT JOIN newm n ON e.mall_id = n.mall_id
              LEFT JOIN sold s ON e.goods_id = s.goods_id
),
c AS (
  SELECT CASE WHEN grouping(merchant_type) = 1 THEN 'TOTAL' ELSE merchant_type END AS merchant_type,
         CASE WHEN grouping(channel) = 1 THEN 'TOTAL' ELSE channel END AS channel,
         count(goods_id) AS goods_cnt,
         count(*) FILTER (WHERE sold) AS sold_cnt,
         count(*) FILTER (WHERE fst_check_status = 3) AS first_rejected_cnt,
         count(*) FILTER (WHERE fst_check_status = 2) AS first_approved_cnt,
         count(*) FILTER (WHERE fst_check_status = 3 AND scnd_check_status = 2) AS second_approved_cnt,
         count(*) FILTER (WHERE fst_check_status = 3 AND lst_check_status = 2) AS recovered_cnt,
         count(*) FILTER (WHERE fst_check_status = 3 AND lst_check_status IN (1, 3)) AS failed_cnt,
         avg(CASE WHEN fst_check_status = 3 AND lst_check_status = 2
                  THEN lst_checked_time - fst_sbmt_time END) AS avg_recovery_seconds,
         avg(CASE WHEN fst_check_status = 3 AND lst_check_status = 2 THEN cnt END) AS avg_recovery_attempts
  FROM base GROUP BY CUBE (merchant_type, channel) HAVING count(*) > 0
)
SELECT merchant_type, channel,
       goods_cnt, sold_cnt, sold_cnt / NULLIF(goods_cnt, 0) AS sold_rate,
       first_rejected_cnt, first_rejected_cnt / NULLIF(goods_cnt, 0) AS first_rejected_rate,
       first_approved_cnt, first_approved_cnt / NULLIF(goods_cnt, 0) AS first_approved_rate,
       second_approved_cnt, second_approved_cnt / NULLIF(first_rejected_cnt, 0) AS second_approved_rate,
       recovered_cnt, recovered_cnt / NULLIF(first_rejected_cnt, 0) AS recovered_rate,
       failed_cnt, failed_cnt / NULLIF(first_rejected_cnt, 0) AS failed_rate,
       avg_recovery_seconds, avg_recovery_attempts
FROM c"""

RESUBMISSION_REPORT = "WITH " + LIFECYCLE_CTE + """
SELECT CASE WHEN grouping(fst_channel) = 1 THEN 'TOTAL' ELSE fst_channel END AS channel,
       count(*) AS rejected_cnt, count(*) FILTER (WHERE cnt >= 2) AS resubmitted_cnt
FROM elig WHERE fst_check_status = 3
GROUP BY CUBE (fst_channel) HAVING count(*) > 0"""

ABANDONED_SAMPLE_REPORT = "WITH " + LIFECYCLE_CTE + """
SELECT fst_channel AS channel, mall_id, goods_id, fst_goods_name AS goods_name
FROM elig WHERE fst_check_status = 3 AND cnt = 1
QUALIFY row_number() OVER (PARTITION BY fst_channel ORDER BY
  md5(concat_ws(':', '42', coalesce(CAST(mall_id AS VARCHAR), ''),
                coalesce(CAST(goods_id AS VARCHAR), ''))),
  mall_id NULLS FIRST, goods_id NULLS FIRST) <= 250"""

CATEGORY_GAP_REPORT = "WITH " + LIFECYCLE_CTE + """,
onsale AS (
  SELECT DISTINCT mall_id, cate_id FROM goods_catalog WHERE pt = '2021-10-31' AND is_avlb_buy = 1
),
failed AS (
  SELECT e.fst_channel AS channel, o.mall_id IS NULL AS gap
  FROM elig e LEFT JOIN onsale o ON e.mall_id = o.mall_id AND e.fst_cate_id = o.cate_id
  WHERE e.fst_check_status = 3 AND e.lst_check_status IN (1, 3) AND e.fst_pt = '2021-11-01'
)
SELECT CASE WHEN grouping(channel) = 1 THEN 'TOTAL' ELSE channel END AS channel,
       count(*) AS failed_cnt, count(*) FILTER (WHERE gap) AS no_category_cnt
FROM failed GROUP BY CUBE (channel) HAVING count(*) > 0"""

# Candidates of the relisting reports: rows of products not live, submitted
# (UTC) from the cohort day through two days later.
_CANDS = """,
cands AS (
  SELECT * FROM seq WHERE is_shop = 0
    AND sbmt_time >= {lo} AND sbmt_time < {hi}
)"""

_RELISTING_BODY = """,
hits AS (
  SELECT a.mall_id, a.channel,
    EXISTS (SELECT 1 FROM cands c WHERE c.mall_id = a.mall_id AND c.cate_id = a.cate_id
            AND c.sbmt_time > a.checked_time) AS cat_hit,
    {title_hit} AS title_hit
  FROM anchors a
)
SELECT CASE WHEN grouping(channel) = 1 THEN 'TOTAL' ELSE channel END AS channel,
       count(DISTINCT mall_id) AS shop_cnt,
       count(DISTINCT mall_id) FILTER (WHERE cat_hit) AS same_category_shop_cnt,
       count(DISTINCT mall_id) FILTER (WHERE title_hit) AS same_title_shop_cnt
FROM hits GROUP BY CUBE (channel) HAVING count(*) > 0"""

_LO = 1635724800  # 2021-11-01 00:00:00 UTC
_HI = _LO + 3 * 86400

RELISTING_REPORT = "WITH " + ANCHORS_CTE + _CANDS.format(lo=_LO, hi=_HI) + \
    _RELISTING_BODY.format(title_hit="""(EXISTS (SELECT 1 FROM cands c WHERE c.mall_id = a.mall_id
            AND c.cate_id = a.cate_id AND c.sbmt_time > a.checked_time)
        AND EXISTS (SELECT 1 FROM cands c WHERE c.mall_id = a.mall_id
            AND c.goods_name = a.goods_name))""")

RELISTING_REPORT_STRICT = "WITH " + ANCHORS_CTE + _CANDS.format(lo=_LO, hi=_HI) + \
    _RELISTING_BODY.format(title_hit="""EXISTS (SELECT 1 FROM cands c WHERE c.mall_id = a.mall_id
            AND c.goods_name = a.goods_name AND c.sbmt_time > a.checked_time)""")

RELISTING_BY_WINDOW_LENGTH = "WITH " + ANCHORS_CTE + _CANDS.format(lo=_LO, hi=_LO + 7 * 86400) + """,
lens AS (SELECT CAST(range AS INTEGER) AS window_days FROM range(1, 8)),
hits AS (
  SELECT l.window_days, a.mall_id, a.channel,
    EXISTS (SELECT 1 FROM cands c WHERE c.mall_id = a.mall_id AND c.cate_id = a.cate_id
            AND c.sbmt_time > a.checked_time AND c.sbmt_time < """ + str(_LO) + """ + 86400 * l.window_days) AS cat_hit,
    EXISTS (SELECT 1 FROM cands c WHERE c.mall_id = a.mall_id AND c.goods_name = a.goods_name
            AND c.sbmt_time > a.checked_time AND c.sbmt_time < """ + str(_LO) + """ + 86400 * l.window_days) AS title_hit
  FROM anchors a, lens l
)
SELECT window_days, CASE WHEN grouping(channel) = 1 THEN 'TOTAL' ELSE channel END AS channel,
       count(DISTINCT mall_id) AS shop_cnt,
       count(DISTINCT mall_id) FILTER (WHERE cat_hit) AS same_category_shop_cnt,
       count(DISTINCT mall_id) FILTER (WHERE title_hit) AS same_title_shop_cnt
FROM hits GROUP BY GROUPING SETS ((window_days, channel), (window_days)) HAVING count(*) > 0"""

RELISTING_BY_COHORT_DAY = "WITH " + LIFECYCLE_CTE + """,
anchors AS (
  SELECT fst_pt AS day, mall_id, fst_channel AS channel, goods_id, fst_goods_name AS goods_name,
         fst_cate_id AS cate_id, fst_checked_time AS checked_time
  FROM elig
  WHERE fst_check_status = 3 AND cnt = 1 AND fst_pt BETWEEN '2021-11-01' AND '2021-12-01'
    AND CAST(CAST(make_timestamp(fst_checked_time * 1000000) AS DATE) AS VARCHAR) = fst_pt
  QUALIFY row_number() OVER (PARTITION BY fst_pt, mall_id ORDER BY fst_checked_time, goods_id) = 1
),
cands AS (SELECT * FROM seq WHERE is_shop = 0 AND sbmt_time IS NOT NULL),
hits AS (
  SELECT a.day, a.mall_id, a.channel,
    EXISTS (SELECT 1 FROM cands c WHERE c.mall_id = a.mall_id AND c.cate_id = a.cate_id
            AND c.sbmt_time > a.checked_time
            AND c.sbmt_time < epoch(CAST(a.day AS DATE)) + 3 * 86400
            AND c.sbmt_time >= epoch(CAST(a.day AS DATE))) AS cat_hit,
    EXISTS (SELECT 1 FROM cands c WHERE c.mall_id = a.mall_id AND c.goods_name = a.goods_name
            AND c.sbmt_time > a.checked_time
            AND c.sbmt_time < epoch(CAST(a.day AS DATE)) + 3 * 86400
            AND c.sbmt_time >= epoch(CAST(a.day AS DATE))) AS title_hit
  FROM anchors a
)
SELECT day, CASE WHEN grouping(channel) = 1 THEN 'TOTAL' ELSE channel END AS channel,
       count(DISTINCT mall_id) AS shop_cnt,
       count(DISTINCT mall_id) FILTER (WHERE cat_hit) AS same_category_shop_cnt,
       count(DISTINCT mall_id) FILTER (WHERE title_hit) AS same_title_shop_cnt
FROM hits GROUP BY GROUPING SETS ((day, channel), (day)) HAVING count(*) > 0"""

RELISTING_BY_CATEGORY_FAMILIARITY = "WITH " + ANCHORS_CTE + _CANDS.format(lo=_LO, hi=_HI) + """,
onsale AS (
  SELECT DISTINCT mall_id, cate_id FROM goods_catalog WHERE pt = '2021-10-31' AND is_avlb_buy = 1
),
hits AS (
  SELECT a.channel,
    EXISTS (SELECT 1 FROM onsale o WHERE o.mall_id = a.mall_id AND o.cate_id = a.cate_id) AS familiar,
    EXISTS (SELECT 1 FROM cands c WHERE c.mall_id = a.mall_id AND c.cate_id = a.cate_id
            AND c.sbmt_time > a.checked_time) AS cat_hit
  FROM anchors a
)
SELECT channel, familiar, count(*) AS anchors, count(*) FILTER (WHERE cat_hit) AS same_category
FROM hits GROUP BY channel, familiar"""

_TRAIL = """,
pairs AS (
  SELECT DISTINCT a.channel, a.mall_id, a.goods_id AS rejected_goods_id,
         a.goods_name AS rejected_goods_name,
         strftime(make_timestamp(a.checked_time * 1000000), '%Y-%m-%d %H:%M:%S') AS rejected_at,
         s.goods_id AS new_goods_id, s.goods_name AS new_goods_name,
         strftime(make_timestamp(s.sbmt_time * 1000000), '%Y-%m-%d %H:%M:%S') AS submitted_at
  FROM {anchors} a JOIN seq s ON s.mall_id = a.mall_id AND s.is_shop = 0
       AND s.sbmt_time > a.checked_time
),
trail AS (
  SELECT * FROM pairs
  QUALIFY row_number() OVER (PARTITION BY channel, mall_id
          ORDER BY submitted_at, new_goods_id NULLS FIRST, new_goods_name NULLS FIRST) <= 10
)
SELECT * FROM trail
UNION ALL
SELECT a.channel, a.mall_id, a.goods_id, a.goods_name,
       strftime(make_timestamp(a.checked_time * 1000000), '%Y-%m-%d %H:%M:%S'),
       NULL, NULL, NULL
FROM {anchors} a WHERE {unmatched}"""

_DRAWN = """,
drawn AS (
  SELECT * FROM anchors
  QUALIFY row_number() OVER (PARTITION BY channel ORDER BY
    md5(concat_ws(':', '42', coalesce(CAST(mall_id AS VARCHAR), ''))), mall_id NULLS FIRST) <= 250
)"""

FOLLOWUP_TRAIL_REPORT = "WITH " + ANCHORS_CTE + _DRAWN + _TRAIL.format(
    anchors="drawn", unmatched="a.mall_id IS NULL")

FOLLOWUP_TRAIL_KEEP_UNMATCHED = "WITH " + ANCHORS_CTE + _DRAWN + _TRAIL.format(
    anchors="drawn",
    unmatched="NOT EXISTS (SELECT 1 FROM trail t WHERE t.mall_id = a.mall_id)")

FOLLOWUP_TRAIL_ALL_ANCHORS = "WITH " + ANCHORS_CTE + _TRAIL.format(
    anchors="anchors", unmatched="a.mall_id IS NULL")

_ELIG = "WITH " + LIFECYCLE_CTE

FUNNEL_BY_CATEGORY = _ELIG + """
SELECT fst_cate_id AS cate_id, fst_channel AS channel, count(*) AS goods_cnt,
       count(*) FILTER (WHERE fst_check_status = 3) AS first_rejected_cnt,
       count(*) FILTER (WHERE fst_check_status = 3 AND lst_check_status = 2) AS recovered_cnt,
       count(*) FILTER (WHERE fst_check_status = 3 AND lst_check_status IN (1, 3)) AS failed_cnt,
       count(*) FILTER (WHERE fst_check_status = 3 AND cnt = 1) AS abandoned_cnt,
       (count(*) FILTER (WHERE fst_check_status = 3)) / count(*) AS first_rejected_rate,
       (count(*) FILTER (WHERE fst_check_status = 3 AND lst_check_status = 2))
         / NULLIF(count(*) FILTER (WHERE fst_check_status = 3), 0) AS recovered_rate
FROM elig GROUP BY fst_cate_id, fst_channel"""

DAILY_FUNNEL = _ELIG + """
SELECT fst_pt AS day, CASE WHEN grouping(fst_channel) = 1 THEN 'TOTAL' ELSE fst_channel END AS channel,
       count(*) AS goods_cnt,
       count(*) FILTER (WHERE fst_check_status = 2) AS first_approved_cnt,
       count(*) FILTER (WHERE fst_check_status = 3) AS first_rejected_cnt,
       count(*) FILTER (WHERE fst_check_status = 3 AND lst_check_status = 2) AS recovered_cnt,
       count(*) FILTER (WHERE fst_check_status = 3 AND lst_check_status IN (1, 3)) AS failed_cnt,
       count(*) FILTER (WHERE fst_check_status = 3 AND cnt = 1) AS abandoned_cnt
FROM elig GROUP BY GROUPING SETS ((fst_pt, fst_channel), (fst_pt))"""

ATTEMPTS_HISTOGRAM = _ELIG + """
SELECT fst_channel AS channel, cnt AS attempts, count(*) AS products,
       count(*) FILTER (WHERE lst_check_status = 2) AS recovered,
       avg(CASE WHEN lst_check_status = 2 THEN lst_checked_time - fst_sbmt_time END)
         AS avg_recovery_seconds
FROM elig WHERE fst_check_status = 3 GROUP BY fst_channel, cnt"""

RECOVERY_DAYS_DISTRIBUTION = _ELIG + """
SELECT fst_channel AS channel,
       CAST(floor((lst_checked_time - fst_sbmt_time) / 86400) AS BIGINT) AS days,
       count(*) AS products, avg(cnt) AS avg_attempts
FROM elig WHERE fst_check_status = 3 AND lst_check_status = 2
  AND fst_sbmt_time IS NOT NULL AND lst_checked_time IS NOT NULL
GROUP BY 1, 2"""

_NEWM = """,
newm AS (
  SELECT DISTINCT mall_id FROM mall_profile
  WHERE pt = '2022-01-20'
    AND regexp_full_match(fst_aprvd_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
    AND try_strptime(fst_aprvd_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND substr(fst_aprvd_time, 1, 10) >= '2021-10-01'
),
sold AS (
  SELECT DISTINCT goods_id FROM goods_sales WHERE pt = '2022-01-20' AND ordr_crt_ordr_cnt_std > 0
)"""

RESUBMISSION_BY_MERCHANT_TYPE = _ELIG + _NEWM + """,
base AS (
  SELECT e.*, CASE WHEN n.mall_id IS NOT NULL THEN 'NEW' ELSE 'OLD' END AS merchant_type
  FROM elig e LEFT JOIN newm n ON e.mall_id = n.mall_id WHERE e.fst_check_status = 3
),
c AS (
  SELECT CASE WHEN grouping(merchant_type) = 1 THEN 'TOTAL' ELSE merchant_type END AS merchant_type,
         CASE WHEN grouping(fst_channel) = 1 THEN 'TOTAL' ELSE fst_channel END AS channel,
         count(*) AS rejected_cnt, count(*) FILTER (WHERE cnt >= 2) AS resubmitted_cnt,
         count(*) FILTER (WHERE cnt = 1) AS abandoned_cnt
  FROM base GROUP BY CUBE (merchant_type, fst_channel) HAVING count(*) > 0
)
SELECT *, resubmitted_cnt / NULLIF(rejected_cnt, 0) AS resubmitted_rate FROM c"""

SHOP_REJECTION_LEADERBOARD = _ELIG + """,
per_shop AS (
  SELECT mall_id, count(*) AS goods_cnt,
         count(*) FILTER (WHERE fst_check_status = 3) AS first_rejected_cnt,
         count(*) FILTER (WHERE fst_check_status = 3 AND lst_check_status IN (1, 3)) AS failed_cnt
  FROM elig WHERE mall_id IS NOT NULL GROUP BY mall_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY first_rejected_cnt DESC, goods_cnt DESC, mall_id) AS INTEGER)
           AS rank, mall_id, goods_cnt, first_rejected_cnt, failed_cnt,
         first_rejected_cnt / goods_cnt AS first_rejected_rate
  FROM per_shop) WHERE rank <= 100"""

SALES_BY_REVIEW_PATH = _ELIG + """,
orders AS (
  SELECT goods_id, max(ordr_crt_ordr_cnt_std) AS o FROM goods_sales WHERE pt = '2022-01-20'
  GROUP BY goods_id
),
base AS (
  SELECT e.fst_channel AS channel,
         CASE WHEN fst_check_status = 2 THEN 'FIRST_APPROVED'
              WHEN fst_check_status = 3 AND lst_check_status = 2 THEN 'RECOVERED'
              WHEN fst_check_status = 3 AND lst_check_status IN (1, 3) THEN 'FAILED'
              ELSE 'OTHER' END AS path,
         coalesce(o.o, 0) AS orders
  FROM elig e LEFT JOIN orders o ON e.goods_id = o.goods_id
)
SELECT channel, path, count(*) AS goods_cnt, count(*) FILTER (WHERE orders > 0) AS sold_cnt,
       (count(*) FILTER (WHERE orders > 0)) / count(*) AS sold_rate,
       CAST(sum(orders) AS BIGINT) AS orders
FROM base GROUP BY channel, path"""

SHOP_REVIEW_FUNNEL = _ELIG + _NEWM + """
SELECT e.mall_id, CASE WHEN max(n.mall_id) IS NOT NULL THEN 'NEW' ELSE 'OLD' END AS merchant_type,
       count(*) AS goods_cnt, count(s.goods_id) AS sold_cnt,
       count(*) FILTER (WHERE fst_check_status = 3) AS first_rejected_cnt,
       count(*) FILTER (WHERE fst_check_status = 3 AND lst_check_status = 2) AS recovered_cnt,
       count(*) FILTER (WHERE fst_check_status = 3 AND lst_check_status IN (1, 3)) AS failed_cnt,
       count(*) FILTER (WHERE fst_check_status = 3 AND cnt = 1) AS abandoned_cnt,
       avg(CASE WHEN fst_check_status = 3 AND lst_check_status = 2
                THEN lst_checked_time - fst_sbmt_time END) AS avg_recovery_seconds
FROM elig e LEFT JOIN newm n ON e.mall_id = n.mall_id LEFT JOIN sold s ON e.goods_id = s.goods_id
WHERE e.mall_id IS NOT NULL GROUP BY e.mall_id"""

_ONSALE = """,
onsale AS (
  SELECT DISTINCT pt, mall_id, cate_id FROM goods_catalog WHERE is_avlb_buy = 1
)"""

CATEGORY_FAMILIARITY_FUNNEL = _ELIG + _ONSALE + """,
base AS (
  SELECT e.*, EXISTS (SELECT 1 FROM onsale o WHERE o.pt = '2021-10-31' AND o.mall_id = e.mall_id
                      AND o.cate_id = e.fst_cate_id) AS familiar
  FROM elig e
)
SELECT fst_channel AS channel, familiar, count(*) AS goods_cnt,
       count(*) FILTER (WHERE fst_check_status = 3) AS first_rejected_cnt,
       count(*) FILTER (WHERE fst_check_status = 3 AND lst_check_status IN (1, 3)) AS failed_cnt,
       (count(*) FILTER (WHERE fst_check_status = 3)) / count(*) AS first_rejected_rate
FROM base GROUP BY fst_channel, familiar"""

CATEGORY_GAP_BY_DAY = _ELIG + _ONSALE + """,
failed AS (
  SELECT e.fst_pt AS day, e.fst_channel AS channel,
         NOT EXISTS (SELECT 1 FROM onsale o
                     WHERE o.pt = CAST(CAST(e.fst_pt AS DATE) - 1 AS VARCHAR)
                       AND o.mall_id = e.mall_id AND o.cate_id = e.fst_cate_id) AS gap
  FROM elig e
  WHERE e.fst_check_status = 3 AND e.lst_check_status IN (1, 3)
    AND e.fst_pt BETWEEN '2021-11-01' AND '2021-12-01'
    AND CAST(CAST(e.fst_pt AS DATE) - 1 AS VARCHAR) IN (SELECT pt FROM goods_catalog)
)
SELECT day, CASE WHEN grouping(channel) = 1 THEN 'TOTAL' ELSE channel END AS channel,
       count(*) AS failed_cnt, count(*) FILTER (WHERE gap) AS no_category_cnt
FROM failed GROUP BY GROUPING SETS ((day, channel), (day))"""

LIFECYCLE_QUALITY_REPORT = "WITH " + LIFECYCLE_CTE + """,
moved AS (SELECT goods_id FROM life GROUP BY goods_id HAVING count(*) > 1)
SELECT fst_channel AS channel, count(*) AS products,
       count(*) FILTER (WHERE fst_goods_name IS NULL OR fst_goods_name = '') AS null_title,
       count(*) FILTER (WHERE fst_cate_id IS NULL) AS null_category,
       count(*) FILTER (WHERE fst_is_shop IS NULL) AS null_is_shop,
       count(*) FILTER (WHERE fst_check_status IS NULL) AS null_status,
       count(*) FILTER (WHERE mall_id IS NULL) AS null_shop,
       count(*) FILTER (WHERE goods_id IN (SELECT goods_id FROM moved)) AS moved,
       count(*) FILTER (WHERE length(fst_goods_name) > 200) AS long_title
FROM life GROUP BY fst_channel"""

SEEDED_REJECTION_SAMPLE_BY_CATEGORY = _ELIG + """
SELECT fst_cate_id AS cate_id, mall_id, goods_id, fst_goods_name AS goods_name,
       fst_channel AS channel
FROM elig WHERE fst_check_status = 3
QUALIFY row_number() OVER (PARTITION BY fst_cate_id ORDER BY
  md5(concat_ws(':', '42', coalesce(CAST(mall_id AS VARCHAR), ''),
                coalesce(CAST(goods_id AS VARCHAR), ''))),
  mall_id NULLS FIRST, goods_id NULLS FIRST) <= 20"""

MERCHANT_SEGMENTS = """
WITH shops AS (
  SELECT DISTINCT mall_id FROM submissions
  WHERE pt BETWEEN '2021-11-01' AND '2021-12-01' AND mall_id IS NOT NULL
),
prof AS (
  SELECT mall_id, fst_aprvd_time AS t,
         regexp_full_match(fst_aprvd_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
           AND try_strptime(fst_aprvd_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AS ok
  FROM mall_profile WHERE pt = '2022-01-20'
)
SELECT s.mall_id,
       CASE WHEN bool_or(p.ok AND substr(p.t, 1, 10) >= '2021-10-01') THEN 'NEW' ELSE 'OLD' END
         AS merchant_type,
       min(CASE WHEN p.ok THEN p.t END) AS first_approved_at
FROM shops s LEFT JOIN prof p ON s.mall_id = p.mall_id GROUP BY s.mall_id"""

_PERIOD_LOG = """
WITH plog AS (
  SELECT * FROM submissions WHERE pt BETWEEN '2021-11-01' AND '2021-12-01'
  QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY pt) = 1
),
alllog AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY pt) = 1
)"""

_CHANNEL = """CASE src WHEN 0 THEN 'PC' WHEN 1 THEN 'OPEN_PLATFORM' WHEN 2 THEN 'MERCHANT_APP'
              ELSE 'OTHER' END"""

REVIEW_LATENCY_BY_CHANNEL = _PERIOD_LOG + """
SELECT """ + _CHANNEL + """ AS channel,
       CASE check_status WHEN 2 THEN 'APPROVED' ELSE 'REJECTED' END AS status,
       count(*) AS reviews, avg(checked_time - sbmt_time) AS avg_seconds,
       CAST(quantile_disc(checked_time - sbmt_time, 0.5) AS BIGINT) AS p50_seconds,
       CAST(quantile_disc(checked_time - sbmt_time, 0.9) AS BIGINT) AS p90_seconds,
       max(checked_time - sbmt_time) AS max_seconds
FROM plog WHERE check_status IN (2, 3) AND sbmt_time IS NOT NULL AND checked_time IS NOT NULL
GROUP BY 1, 2"""

PENDING_BACKLOG_DAILY = _PERIOD_LOG + """,
days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2021-11-01', DATE '2021-12-02', INTERVAL 1 DAY) t(d)
),
w AS (
  SELECT CAST(days.d AS VARCHAR) AS day, """ + _CHANNEL + """ AS channel,
         count(*) AS waiting,
         count(*) FILTER (WHERE sbmt_time < epoch(days.d)) AS waiting_over_day
  FROM alllog, days
  WHERE sbmt_time IS NOT NULL AND sbmt_time < epoch(days.d) + 86400
    AND (checked_time IS NULL OR checked_time >= epoch(days.d) + 86400)
  GROUP BY 1, 2
)
SELECT * FROM w"""

PRODUCT_SHOP_TRANSFERS = _PERIOD_LOG + """
SELECT goods_id, count(DISTINCT mall_id) AS shops,
       first(mall_id ORDER BY create_time ASC NULLS FIRST, submission_id) AS first_mall_id,
       last(mall_id ORDER BY create_time ASC NULLS FIRST, submission_id) AS last_mall_id,
       count(*) AS submissions
FROM alllog WHERE mall_id IS NOT NULL GROUP BY goods_id HAVING count(DISTINCT mall_id) >= 2"""

TIME_TO_RESUBMIT = "WITH " + RANKED_CTE + """,
a1 AS (SELECT * FROM seq WHERE rn = 1),
a2 AS (SELECT * FROM seq WHERE rn = 2),
w AS (
  SELECT a1.channel, a2.sbmt_time - a1.checked_time AS wait
  FROM a1 JOIN a2 ON a1.goods_id = a2.goods_id
  WHERE a1.channel <> 'OTHER' AND a1.is_shop = 0 AND a1.check_status = 3
    AND a1.checked_time IS NOT NULL AND a2.sbmt_time IS NOT NULL
)
SELECT channel, count(*) AS products, avg(wait) AS avg_wait_seconds,
       CAST(quantile_disc(wait, 0.5) AS BIGINT) AS p50_wait_seconds,
       (count(*) FILTER (WHERE wait <= 86400)) / count(*) AS share_within_day
FROM w GROUP BY channel"""

STATUS_TRANSITION_COUNTS = "WITH " + RANKED_CTE + """
SELECT a.check_status AS from_status, b.check_status AS to_status, count(*) AS transitions
FROM seq a JOIN seq b ON a.goods_id = b.goods_id AND b.rn = a.rn + 1
GROUP BY 1, 2"""

EXCLUSION_IMPACT = _PERIOD_LOG + """,
excluded AS (
  SELECT DISTINCT mall_id FROM mall_flags WHERE pt = '2022-01-20' AND is_blk = 0 AND is_prom = 0
),
b AS (
  SELECT """ + _CHANNEL + """ AS channel, goods_id, l.mall_id, e.mall_id IS NOT NULL AS ex
  FROM plog l LEFT JOIN excluded e ON l.mall_id = e.mall_id
)
SELECT channel, count(*) AS submissions, count(*) FILTER (WHERE ex) AS excluded_submissions,
       count(DISTINCT goods_id) AS products,
       count(DISTINCT goods_id) FILTER (WHERE ex) AS excluded_products,
       count(DISTINCT mall_id) FILTER (WHERE ex) AS excluded_shops
FROM b GROUP BY channel"""

SHOP_SUBMISSION_TOTALS = _PERIOD_LOG + """
SELECT mall_id, count(*) AS submissions, count(DISTINCT goods_id) AS products,
       count(*) FILTER (WHERE check_status = 2) AS approved,
       count(*) FILTER (WHERE check_status = 3) AS rejected,
       count(DISTINCT cate_id) AS categories, min(pt) AS first_day, max(pt) AS last_day
FROM alllog GROUP BY mall_id"""

LATE_ARRIVAL_REPORT = _PERIOD_LOG + """,
l AS (
  SELECT pt, CAST(try_strptime(pt, '%Y-%m-%d') AS DATE)
             - CAST(make_timestamp(create_time * 1000000) AS DATE) AS late
  FROM alllog
)
SELECT pt, count(*) AS rows, count(*) FILTER (WHERE late >= 1) AS late_rows,
       count(*) FILTER (WHERE late = 1) AS late_1d, count(*) FILTER (WHERE late = 2) AS late_2d,
       count(*) FILTER (WHERE late >= 3) AS late_3d_plus,
       count(*) FILTER (WHERE late < 0) AS early_rows, CAST(max(late) AS INTEGER) AS max_late_days
FROM l GROUP BY pt"""

DUPLICATE_DELIVERY_REPORT = """
WITH per AS (SELECT pt, submission_id, count(*) AS n FROM submissions GROUP BY 1, 2),
firsts AS (SELECT submission_id, min(pt) AS first_pt FROM submissions GROUP BY 1)
SELECT p.pt, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_submissions,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE n >= 2) AS repeated_submissions,
       count(*) FILTER (WHERE f.first_pt < p.pt) AS seen_earlier
FROM per p JOIN firsts f USING (submission_id) GROUP BY p.pt"""

SHOP_DAILY_SUBMISSIONS = _PERIOD_LOG + """
SELECT mall_id, CAST(CAST(make_timestamp(sbmt_time * 1000000) AS DATE) AS VARCHAR) AS day,
       count(*) AS submissions, count(DISTINCT goods_id) AS products,
       count(*) FILTER (WHERE check_status = 2) AS approved,
       count(*) FILTER (WHERE check_status = 3) AS rejected,
       count(*) FILTER (WHERE check_status = 1) AS pending,
       count(*) FILTER (WHERE check_status IS NULL OR check_status NOT IN (1, 2, 3)) AS other
FROM alllog WHERE mall_id IS NOT NULL AND sbmt_time IS NOT NULL GROUP BY 1, 2"""

HOURLY_SUBMISSION_PROFILE = _PERIOD_LOG + """
SELECT CAST(hour(make_timestamp(sbmt_time * 1000000)) AS INTEGER) AS hour,
       """ + _CHANNEL + """ AS channel, count(*) AS submissions,
       count(*) FILTER (WHERE check_status = 3) AS rejected,
       (count(*) FILTER (WHERE check_status = 3)) / count(*) AS rejected_share
FROM plog WHERE sbmt_time IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_LISTINGS_BY_SHOP = "WITH " + RANKED_CTE + """
SELECT mall_id, goods_name, count(DISTINCT goods_id) AS products, count(*) AS submissions,
       count(*) FILTER (WHERE check_status = 3) AS rejected, min(sbmt_time) AS first_sbmt_time
FROM seq WHERE mall_id IS NOT NULL AND goods_name IS NOT NULL AND goods_name <> ''
GROUP BY mall_id, goods_name HAVING count(DISTINCT goods_id) >= 2"""

RESUBMISSION_CHANGES = "WITH " + LIFECYCLE_CTE + """,
g AS (
  SELECT mall_id, goods_id,
         max(CASE WHEN rn = 2 THEN 1 END) AS has2,
         first(goods_name ORDER BY rn) FILTER (WHERE rn = 1) AS n1,
         first(goods_name ORDER BY rn) FILTER (WHERE rn = 2) AS n2,
         first(cate_id ORDER BY rn) FILTER (WHERE rn = 1) AS c1,
         first(cate_id ORDER BY rn) FILTER (WHERE rn = 2) AS c2,
         first(channel ORDER BY rn) FILTER (WHERE rn = 1) AS h1,
         first(channel ORDER BY rn) FILTER (WHERE rn = 2) AS h2,
         first(check_status ORDER BY rn) FILTER (WHERE rn = 2) AS s2
  FROM seq WHERE rn <= 2 GROUP BY mall_id, goods_id
),
b AS (
  SELECT e.fst_channel AS channel, n1 IS DISTINCT FROM n2 AS t, c1 IS DISTINCT FROM c2 AS c,
         h1 IS DISTINCT FROM h2 AS h, s2 = 2 AS ok
  FROM elig e JOIN g ON e.mall_id IS NOT DISTINCT FROM g.mall_id AND e.goods_id = g.goods_id
  WHERE e.fst_check_status = 3 AND g.has2 = 1
)
SELECT CASE WHEN grouping(channel) = 1 THEN 'TOTAL' ELSE channel END AS channel,
       count(*) AS resubmitted, count(*) FILTER (WHERE t) AS title_changed,
       count(*) FILTER (WHERE c) AS category_changed, count(*) FILTER (WHERE h) AS channel_changed,
       count(*) FILTER (WHERE ok) AS second_approved
FROM b GROUP BY CUBE (channel) HAVING count(*) > 0"""

REJECTED_AFTER_APPROVAL = "WITH " + LIFECYCLE_CTE + """,
g AS (
  SELECT mall_id, goods_id, min(rn) FILTER (WHERE check_status = 2) AS first_ok,
         max(rn) FILTER (WHERE check_status = 3) AS last_rej
  FROM seq GROUP BY mall_id, goods_id
)
SELECT e.fst_channel AS channel, count(*) AS products,
       count(*) FILTER (WHERE e.lst_check_status = 3) AS ended_rejected
FROM elig e JOIN g ON e.mall_id IS NOT DISTINCT FROM g.mall_id AND e.goods_id = g.goods_id
WHERE g.first_ok < g.last_rej GROUP BY e.fst_channel"""

CATALOG_ON_SALE_BY_SHOP = """
SELECT mall_id, pt, count(DISTINCT goods_id) AS products,
       count(DISTINCT goods_id) FILTER (WHERE is_avlb_buy = 1) AS on_sale_products,
       count(DISTINCT cate_id) AS categories,
       count(DISTINCT cate_id) FILTER (WHERE is_avlb_buy = 1) AS on_sale_categories
FROM goods_catalog GROUP BY mall_id, pt"""

SNAPSHOT_DUPLICATE_REPORT = """
WITH r AS (
  SELECT 'mall_flags' AS table_name, pt, mall_id AS key,
         CAST(row(is_blk, is_prom) AS VARCHAR) AS v FROM mall_flags
  UNION ALL SELECT 'mall_profile', pt, mall_id, CAST(row(fst_aprvd_time) AS VARCHAR) FROM mall_profile
  UNION ALL SELECT 'goods_sales', pt, goods_id, CAST(row(ordr_crt_ordr_cnt_std) AS VARCHAR)
  FROM goods_sales
  UNION ALL SELECT 'goods_catalog', pt, goods_id, CAST(row(mall_id, cate_id, is_avlb_buy) AS VARCHAR)
  FROM goods_catalog
),
k AS (
  SELECT table_name, pt, key, count(*) AS n, count(DISTINCT v) AS variants
  FROM r GROUP BY 1, 2, 3
)
SELECT table_name, pt, CAST(sum(n) AS BIGINT) AS rows, count(*) AS keys,
       count(*) FILTER (WHERE n >= 2) AS repeated_keys,
       count(*) FILTER (WHERE variants >= 2) AS conflicting_keys
FROM k GROUP BY 1, 2"""

SHOP_FLAG_CHANGES = """
WITH st AS (
  SELECT mall_id, pt, CASE WHEN bool_or(coalesce(is_blk = 0 AND is_prom = 0, false))
                           THEN 'EXCLUDED' ELSE 'KEPT' END AS state
  FROM mall_flags GROUP BY 1, 2
),
days AS (SELECT DISTINCT pt FROM mall_flags),
pairs AS (SELECT pt AS prev_pt, lead(pt) OVER (ORDER BY pt) AS pt FROM days),
c AS (
  SELECT m.mall_id, p.pt,
         coalesce((SELECT state FROM st WHERE st.mall_id = m.mall_id AND st.pt = p.prev_pt), 'ABSENT')
           AS state_before,
         coalesce((SELECT state FROM st WHERE st.mall_id = m.mall_id AND st.pt = p.pt), 'ABSENT')
           AS state_after
  FROM pairs p JOIN (SELECT DISTINCT mall_id, pt FROM st) m ON m.pt IN (p.prev_pt, p.pt)
  WHERE p.pt IS NOT NULL
)
SELECT DISTINCT * FROM c WHERE state_before <> state_after"""

QUARANTINE_SUBMISSIONS = """
SELECT DISTINCT submission_id, pt,
  CASE WHEN create_time IS NULL THEN 'create_time_null'
       WHEN sbmt_time IS NULL THEN 'sbmt_time_null'
       WHEN sbmt_time < create_time THEN 'sbmt_before_create'
       WHEN checked_time IS NOT NULL AND checked_time < sbmt_time THEN 'checked_before_sbmt'
       ELSE 'bad_pt' END AS reason
FROM submissions
WHERE create_time IS NULL OR sbmt_time IS NULL OR sbmt_time < create_time
   OR (checked_time IS NOT NULL AND checked_time < sbmt_time)
   OR NOT regexp_full_match(pt, '\\d{4}-\\d{2}-\\d{2}') OR try_strptime(pt, '%Y-%m-%d') IS NULL"""

INGEST_SUBMISSION_LOG = """
SELECT DISTINCT * FROM submissions
WHERE create_time IS NOT NULL AND sbmt_time IS NOT NULL AND sbmt_time >= create_time
  AND (checked_time IS NULL OR checked_time >= sbmt_time)
  AND regexp_full_match(pt, '\\d{4}-\\d{2}-\\d{2}') AND try_strptime(pt, '%Y-%m-%d') IS NOT NULL"""

LIFECYCLE_DAILY_UPSERT = PRODUCT_LIFECYCLE

STREAM_DEDUP_SUBMISSIONS = """
SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY pt) = 1"""

STREAM_PRODUCT_LIFECYCLE = """
WITH d AS (
  SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY pt) = 1
)
SELECT goods_id, count(*) AS attempts,
  first(mall_id ORDER BY create_time ASC NULLS FIRST, submission_id) AS fst_mall_id,
  first(check_status ORDER BY create_time ASC NULLS FIRST, submission_id) AS fst_check_status,
  first(sbmt_time ORDER BY create_time ASC NULLS FIRST, submission_id) AS fst_sbmt_time,
  last(mall_id ORDER BY create_time ASC NULLS FIRST, submission_id) AS lst_mall_id,
  last(check_status ORDER BY create_time ASC NULLS FIRST, submission_id) AS lst_check_status,
  last(checked_time ORDER BY create_time ASC NULLS FIRST, submission_id) AS lst_checked_time
FROM d GROUP BY goods_id"""

STREAM_HOURLY_REVIEW_COUNTS = """
WITH d AS (
  SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY pt) = 1
)
SELECT strftime(date_trunc('hour', make_timestamp(checked_time * 1000000)), '%Y-%m-%d %H:%M:%S')
         AS window_start, """ + _CHANNEL + """ AS channel, check_status AS status,
       count(*) AS reviews
FROM d WHERE checked_time IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_SHOP_REJECTION_ALERTS = """
WITH d AS (
  SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY pt) = 1
)
SELECT mall_id, CAST(CAST(make_timestamp(checked_time * 1000000) AS DATE) AS VARCHAR) AS day,
       count(*) AS rejected
FROM d WHERE mall_id IS NOT NULL AND check_status = 3 AND checked_time IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 50"""

STREAM_PENDING_BACKLOG = """
WITH d AS (
  SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY pt) = 1
)
SELECT """ + _CHANNEL + """ AS channel, count(*) AS open_cnt, min(sbmt_time) AS oldest_sbmt_time
FROM d WHERE check_status = 1 AND checked_time IS NULL GROUP BY 1"""

ON_SALE_DESPITE_REJECTION = """
WITH d AS (
  SELECT DISTINCT goods_id, submission_id, check_status, checked_time
  FROM submissions WHERE check_status IN (2, 3) AND checked_time IS NOT NULL
), c AS (
  SELECT DISTINCT pt, goods_id, mall_id, cate_id, epoch(TRY_CAST(pt AS DATE)) AS day_start
  FROM goods_catalog
  WHERE is_avlb_buy = 1 AND regexp_full_match(pt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(pt AS DATE) IS NOT NULL
), j AS (
  SELECT c.*, d.submission_id, d.check_status, d.checked_time,
    row_number() OVER (PARTITION BY c.pt, c.goods_id
                       ORDER BY d.checked_time DESC, d.submission_id DESC) AS age,
    bool_or(d.check_status = 2) OVER (PARTITION BY c.pt, c.goods_id) AS approved_before
  FROM c JOIN d ON c.goods_id = d.goods_id AND d.checked_time < c.day_start
)
SELECT pt, goods_id, mall_id, cate_id, submission_id, checked_time AS rejected_at, approved_before
FROM j WHERE age = 1 AND check_status = 3"""

REJECTION_AFTERMATH = "WITH " + LIFECYCLE_CTE + """,
rejected AS (SELECT *, fst_checked_time // 86400 AS day FROM elig WHERE fst_check_status = 3),
listings AS (
  SELECT DISTINCT mall_id, goods_id, goods_name, cate_id, sbmt_time, sbmt_time // 86400 AS day FROM seq WHERE is_shop = 0
),
fate AS (
  SELECT r.fst_channel AS channel,
         CASE WHEN r.cnt >= 2 THEN 'RESUBMITTED'
              WHEN bool_or(l.goods_name = r.fst_goods_name) THEN 'SAME_TITLE'
              WHEN bool_or(l.cate_id = r.fst_cate_id) THEN 'SAME_CATEGORY'
              WHEN count(l.goods_id) > 0 THEN 'OTHER_LISTING' ELSE 'NO_LISTING' END AS aftermath
  FROM rejected r LEFT JOIN listings l
    ON l.mall_id = r.mall_id AND l.goods_id <> r.goods_id AND l.sbmt_time > r.fst_checked_time AND l.day <= r.day + 2
  GROUP BY r.mall_id, r.goods_id, r.fst_channel, r.cnt
),
counts AS (
  SELECT channel, aftermath, count(*) AS products FROM fate GROUP BY ALL
  UNION ALL SELECT 'TOTAL', aftermath, count(*) FROM fate GROUP BY ALL
)
SELECT channel, aftermath, products, products / sum(products) OVER (PARTITION BY channel) AS share FROM counts"""

CATALOG_HISTORY = """
WITH days AS (SELECT pt, row_number() OVER (ORDER BY pt) AS n FROM (SELECT DISTINCT pt FROM goods_catalog)),
states AS (SELECT DISTINCT goods_id, mall_id, cate_id, is_avlb_buy, pt, n FROM goods_catalog JOIN days USING (pt)),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY goods_id, mall_id, cate_id, is_avlb_buy ORDER BY n) AS run FROM states
)
SELECT goods_id, mall_id, cate_id, is_avlb_buy, min(pt) AS valid_from, max(pt) AS valid_to
FROM runs GROUP BY goods_id, mall_id, cate_id, is_avlb_buy, run"""

STREAM_UNANSWERED_REJECTIONS = """
WITH log AS (
  SELECT DISTINCT submission_id, mall_id, goods_id, check_status, sbmt_time, checked_time FROM submissions
)
SELECT submission_id, mall_id, goods_id, checked_time AS rejected_at,
       CAST(CAST(make_timestamp(checked_time * 1000000) AS DATE) + 2 AS VARCHAR) AS last_day
FROM log r
WHERE check_status = 3 AND checked_time IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM log a
  WHERE a.goods_id = r.goods_id AND a.submission_id <> r.submission_id AND a.sbmt_time > r.checked_time
    AND CAST(make_timestamp(a.sbmt_time * 1000000) AS DATE)
        <= CAST(make_timestamp(r.checked_time * 1000000) AS DATE) + 2)"""
