"""Declared schemas of the raw input tables.

Every reader casts by name to these types, so a file with extra columns or a
different physical type still yields the same logical table.  Key columns must
be present in the file; optional columns that are missing are filled with null.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
TS = T.TimestampType()
I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MERCHANTS = _schema(
    ("merchant_id", S), ("name", S), ("industry", S), ("zone", S), ("city", S),
    ("district", S), ("opened_on", S), ("address", S), ("brand", S), ("closed_on", S),
)

BAND_COLUMNS = (
    "sales_bucket", "transactions_bucket", "customers_bucket",
    "ticket_bucket", "operating_age_bucket", "approval_bucket",
)

MONTHLY_SALES = _schema(
    ("merchant_id", S), ("month", S),
    *[(c, S) for c in BAND_COLUMNS],
    ("delivery_share", D), ("industry_rank", D), ("zone_rank", D),
    ("received_at", TS),
)

SHARE_COLUMNS = (
    "male_1020", "male_30", "male_40", "male_50", "male_60",
    "female_1020", "female_30", "female_40", "female_50", "female_60",
)

CUSTOMER_MIX = _schema(
    ("merchant_id", S), ("month", S),
    *[(c, S) for c in SHARE_COLUMNS],
    ("repeat_rate", D), ("new_rate", D),
    ("origin_resident", D), ("origin_worker", D), ("origin_visitor", D),
    ("received_at", TS),
)

DISTRICT_RENT = _schema(
    ("quarter", S), ("district", S), ("rent_all", D), ("rent_ground", D), ("rent_other", D),
)

DISTRICT_FLOW = _schema(
    ("quarter", S), ("district", S), ("footfall", D), ("residents", D), ("workers", D),
)

LEVEL_TEXTS = _schema(("level", I), ("diagnosis", S), ("advice", S))

ANALYSIS_RESPONSES = _schema(
    ("merchant_id", S), ("kind", S), ("response", S), ("received_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "merchants": MERCHANTS,
    "monthly_sales": MONTHLY_SALES,
    "customer_mix": CUSTOMER_MIX,
    "district_rent": DISTRICT_RENT,
    "district_flow": DISTRICT_FLOW,
    "level_texts": LEVEL_TEXTS,
    "analysis_responses": ANALYSIS_RESPONSES,
}

# Columns a file must carry; reading fails early without them.
REQUIRED: dict[str, tuple[str, ...]] = {
    "merchants": ("merchant_id",),
    "monthly_sales": ("merchant_id", "month", "received_at"),
    "customer_mix": ("merchant_id", "month", "received_at"),
    "district_rent": ("quarter", "district"),
    "district_flow": ("quarter", "district"),
    "level_texts": ("level", "diagnosis", "advice"),
    "analysis_responses": ("merchant_id", "kind", "received_at"),
}

# Natural key of each table (rows sharing it describe the same thing).
KEYS: dict[str, tuple[str, ...]] = {
    "merchants": ("merchant_id",),
    "monthly_sales": ("merchant_id", "month"),
    "customer_mix": ("merchant_id", "month"),
    "district_rent": ("quarter", "district"),
    "district_flow": ("quarter", "district"),
}

# Original CSV headers of the card-company and public-data files, mapped to
# the names used throughout the library.
CSV_HEADERS: dict[str, dict[str, str]] = {
    "merchants": {
        "ENCODED_MCT": "merchant_id", "MCT_NM": "name", "HPSN_MCT_ZCD_NM": "industry",
        "HPSN_MCT_BZN_CD_NM": "zone", "MCT_SIGUNGU_NM": "city", "LEGAL_DONG": "district",
        "ARE_D": "opened_on", "MCT_BSE_AR": "address", "MCT_BRD_NUM": "brand",
        "MCT_ME_D": "closed_on",
    },
    "monthly_sales": {
        "ENCODED_MCT": "merchant_id", "TA_YM": "month",
        "RC_M1_SAA": "sales_bucket", "RC_M1_TO_UE_CT": "transactions_bucket",
        "RC_M1_UE_CUS_CN": "customers_bucket", "RC_M1_AV_NP_AT": "ticket_bucket",
        "MCT_OPE_MS_CN": "operating_age_bucket", "APV_CE_RAT": "approval_bucket",
        "DLV_SAA_RAT": "delivery_share", "M12_SME_RY_SAA_PCE_RT": "industry_rank",
        "M12_SME_BZN_SAA_PCE_RT": "zone_rank",
    },
    "customer_mix": {
        "ENCODED_MCT": "merchant_id", "TA_YM": "month",
        "M12_MAL_1020_RAT": "male_1020", "M12_MAL_30_RAT": "male_30",
        "M12_MAL_40_RAT": "male_40", "M12_MAL_50_RAT": "male_50", "M12_MAL_60_RAT": "male_60",
        "M12_FME_1020_RAT": "female_1020", "M12_FME_30_RAT": "female_30",
        "M12_FME_40_RAT": "female_40", "M12_FME_50_RAT": "female_50",
        "M12_FME_60_RAT": "female_60",
        "MCT_UE_CLN_REU_RAT": "repeat_rate", "MCT_UE_CLN_NEW_RAT": "new_rate",
        "RC_M1_SHC_RSD_UE_CLN_RAT": "origin_resident", "RC_M1_SHC_WP_UE_CLN_RAT": "origin_worker",
        "RC_M1_SHC_FLP_UE_CLN_RAT": "origin_visitor",
    },
    "district_rent": {
        "기간(분기)": "quarter", "행정구역": "district",
        "전체(단위:원/평)": "rent_all", "1층(단위:원/평)": "rent_ground",
        "1층 외(단위:원/평)": "rent_other",
    },
    "district_flow": {
        "기간(분기)": "quarter", "행적구역": "district",
        "유동인구(단위:명/1ha)": "footfall", "주거인구(단위:명/1ha)": "residents",
        "직장인구(단위:명/1ha)": "workers",
    },
}
