"""Explicit schemas of the inputs. `pt` stays text so day partitions never
turn into dates on read."""

from pyspark.sql import types as T

SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("mall_id", T.LongType()),
    T.StructField("goods_id", T.LongType()),
    T.StructField("goods_name", T.StringType()),
    T.StructField("cate_id", T.LongType()),
    T.StructField("src", T.IntegerType()),
    T.StructField("check_status", T.IntegerType()),
    T.StructField("is_shop", T.IntegerType()),
    T.StructField("create_time", T.LongType()),
    T.StructField("sbmt_time", T.LongType()),
    T.StructField("checked_time", T.LongType()),
    T.StructField("pt", T.StringType()),
])

MALL_FLAGS = T.StructType([
    T.StructField("mall_id", T.LongType()),
    T.StructField("is_blk", T.IntegerType()),
    T.StructField("is_prom", T.IntegerType()),
    T.StructField("pt", T.StringType()),
])

MALL_PROFILE = T.StructType([
    T.StructField("mall_id", T.LongType()),
    T.StructField("fst_aprvd_time", T.StringType()),
    T.StructField("pt", T.StringType()),
])

GOODS_SALES = T.StructType([
    T.StructField("goods_id", T.LongType()),
    T.StructField("ordr_crt_ordr_cnt_std", T.LongType()),
    T.StructField("pt", T.StringType()),
])

GOODS_CATALOG = T.StructType([
    T.StructField("goods_id", T.LongType()),
    T.StructField("mall_id", T.LongType()),
    T.StructField("cate_id", T.LongType()),
    T.StructField("is_avlb_buy", T.IntegerType()),
    T.StructField("pt", T.StringType()),
])

BY_TABLE = {
    "submissions": SUBMISSIONS,
    "mall_flags": MALL_FLAGS,
    "mall_profile": MALL_PROFILE,
    "goods_sales": GOODS_SALES,
    "goods_catalog": GOODS_CATALOG,
}

# Output schema of the sequenced (staged) log.
SEQUENCED = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("pt", T.StringType()),
    T.StructField("rn", T.IntegerType()),
    T.StructField("mall_id", T.LongType()),
    T.StructField("goods_id", T.LongType()),
    T.StructField("goods_name", T.StringType()),
    T.StructField("cate_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("check_status", T.IntegerType()),
    T.StructField("is_shop", T.IntegerType()),
    T.StructField("create_time", T.LongType()),
    T.StructField("sbmt_time", T.LongType()),
    T.StructField("checked_time", T.LongType()),
])

LIFECYCLE = T.StructType([
    T.StructField("mall_id", T.LongType()),
    T.StructField("goods_id", T.LongType()),
    T.StructField("fst_channel", T.StringType()),
    T.StructField("fst_is_shop", T.IntegerType()),
    T.StructField("fst_check_status", T.IntegerType()),
    T.StructField("fst_sbmt_time", T.LongType()),
    T.StructField("fst_pt", T.StringType()),
    T.StructField("fst_checked_time", T.LongType()),
    T.StructField("fst_cate_id", T.LongType()),
    T.StructField("fst_goods_name", T.StringType()),
    T.StructField("scnd_check_status", T.IntegerType()),
    T.StructField("lst_check_status", T.IntegerType()),
    T.StructField("lst_checked_time", T.LongType()),
    T.StructField("cnt", T.IntegerType()),
])
