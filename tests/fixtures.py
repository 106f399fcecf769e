"""A small hand-made review log with known answers.

Every shop, product and title here is made up for the tests.  Times are UTC
in 2021; create_time equals sbmt_time and pt is its day.
"""

import calendar
import time

from reviewlens import schemas


def ts(text):
    """'11-01 08:00' in 2021, UTC, as epoch seconds."""
    return calendar.timegm(time.strptime("2021-" + text, "%Y-%m-%d %H:%M"))


def day_of(t):
    return time.strftime("%Y-%m-%d", time.gmtime(t))


# id, mall, goods, name, cate, src, status, is_shop, submitted, checked
LOG = [
    (1, 1, 101, "cup", 10, 0, 2, 0, "11-01 08:00", "11-01 08:10"),
    (2, 1, 102, "pan", 11, 0, 3, 0, "11-01 09:00", "11-01 09:10"),
    (3, 1, 102, "pan v2", 11, 2, 2, 0, "11-01 10:00", "11-01 11:00"),
    (4, 1, 103, "lid", 12, 0, 3, 0, "11-01 12:00", "11-01 12:10"),
    (5, 1, 104, "lid", 12, 0, 2, 0, "11-02 09:00", "11-02 09:10"),
    (6, 2, 201, "hat", 20, 1, 3, 0, "11-01 08:00", "11-01 08:30"),
    (7, 2, 202, "cap", 20, 1, 1, 0, "11-03 23:59", None),
    (8, 2, 203, "belt", 21, 1, 3, 0, "11-01 07:00", "11-01 07:10"),
    (9, 2, 203, "belt", 21, 1, 3, 0, "11-01 07:20", "11-01 07:30"),
    (10, 2, 203, "belt", 21, 1, 1, 0, "11-01 07:40", None),
    (11, 3, 301, "toy", 30, 0, 3, 0, "11-01 08:00", "11-01 08:10"),
    (12, 4, 401, "pen", 40, 2, 3, 0, "11-01 08:00", "11-01 08:10"),
    (13, 4, 402, "pen", 41, 2, 2, 0, "11-02 08:00", "11-02 08:10"),
    (14, 4, 403, "ink", 40, 2, 2, 0, "11-04 00:00", "11-04 00:10"),
    (15, 5, 501, "mug", 50, 0, 3, 0, "11-01 08:00", "11-01 08:10"),
    (16, 6, 601, "box", 60, 9, 3, 0, "11-01 08:00", "11-01 08:10"),
    (17, 6, 602, "bag", 60, 0, 3, 1, "11-01 09:00", "11-01 09:10"),
    (18, 6, 603, "tin", 61, 0, 3, 0, "11-01 23:50", "11-02 00:10"),
    (19, 6, 604, "jar", 62, 0, 3, 0, "10-31 10:00", "10-31 10:10"),
    (20, 6, 604, "jar", 62, 0, 2, 0, "12-01 10:00", "12-01 10:10"),
    (21, 6, 605, "can", 62, 0, 3, 0, "12-02 10:00", "12-02 10:10"),
]


def submissions_rows(log=LOG):
    out = []
    for (i, m, g, n, c, src, st, shop, sub, chk) in log:
        s = ts(sub)
        k = ts(chk) if chk else None
        out.append((i, m, g, n, c, src, st, shop, s, s, k, day_of(s)))
    return out


def inputs(spark, log=LOG):
    from reviewlens.sources.tables import Inputs
    run = "2022-01-20"
    return Inputs(
        submissions=spark.createDataFrame(submissions_rows(log), schemas.SUBMISSIONS),
        mall_flags=spark.createDataFrame(
            [(3, 0, 0, run), (3, 0, 0, run), (4, 1, 0, run), (1, 0, 0, "2022-01-19")],
            schemas.MALL_FLAGS),
        mall_profile=spark.createDataFrame(
            [(1, "2021-10-01 00:00:00", run), (2, "2021-09-30 23:59:59", run), (5, None, run),
             (6, "2021-10-15 12:00:00", run)], schemas.MALL_PROFILE),
        goods_sales=spark.createDataFrame(
            [(101, 5, run), (102, 1, run), (104, 0, run), (402, 2, run)], schemas.GOODS_SALES),
        goods_catalog=spark.createDataFrame(
            [(9001, 1, 12, 1, "2021-10-31"), (9001, 1, 12, 1, "2021-10-31"),
             (9002, 2, 20, 0, "2021-10-31"), (9003, 2, 21, 1, "2021-10-31"),
             (9004, 4, 40, 1, "2021-11-01")], schemas.GOODS_CATALOG),
    )
