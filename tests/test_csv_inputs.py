"""Reading the original CSV files: headers in any order, and null, empty and padded text kept apart."""

from __future__ import annotations

import pytest

from merchwatch.plans.features import panel_of
from merchwatch.sources.readers import MissingColumnError, read_csv_inputs, read_csv_table

# Made-up files: two merchants, one of them with conflicting rows for a month.
FILES = {
    "merchants": 'MCT_NM,ENCODED_MCT,LEGAL_DONG,HPSN_MCT_ZCD_NM,MCT_SIGUNGU_NM\n'
                 '"a ""b"", c\nd",M1," east ","", Upper \n,M2,west,,\n',
    "monthly_sales": "TA_YM,ENCODED_MCT,RC_M1_SAA,DLV_SAA_RAT\n202401,M1,2_10-25%,12.5\n202401,M1,2_10-25%,12.5\n"
                     "202401,M2,2_10-25%,1\n202401,M2,3_25-50%,1\n202402,M2,하위 10%,-999999.9\n",
    "customer_mix": "ENCODED_MCT,TA_YM,M12_MAL_30_RAT\nM1,202401, 7.0 \nM2,202401,1\nM2,202402,-\n",
    "district_rent": "행정구역,기간(분기),전체(단위:원/평)\neast,202401,1000\n",
    "district_flow": "기간(분기),행적구역,유동인구(단위:명/1ha)\n202401,west,30\n",
}


@pytest.fixture()
def files(scratch_dir) -> str:
    for table, text in FILES.items():
        with open(f"{scratch_dir}/{table}.csv", "w", encoding="utf-8-sig", newline="") as fh:
            fh.write(text)
    return scratch_dir


def test_panel_from_files(spark, files):
    rows = {(r.merchant_id, str(r.month)): r for r in panel_of(read_csv_inputs(spark, files)).collect()}
    assert set(rows) == {("M1", "2024-01-01"), ("M2", "2024-02-01")}
    one, two = rows["M1", "2024-01-01"], rows["M2", "2024-02-01"]
    assert (one.name, one.industry, one.city, one.district) == ('a "b", c\nd', "", " Upper ", "east")
    assert (two.name, two.industry, two.city) == (None, None, None)
    assert (one.sales, one.delivery_share, one.male_30, one.rent_all) == (17.5, 12.5, 7.0, 1000.0)
    assert (two.sales, two.delivery_share, two.male_30, two.footfall) == (95.0, None, None, 30.0)


def test_a_missing_key_column_is_named(spark, files):
    with open(f"{files}/merchants.csv", "w", encoding="utf-8") as fh:
        fh.write("MCT_NM\nname\n")
    with pytest.raises(MissingColumnError, match="merchants.*merchant_id"):
        read_csv_table(spark, f"{files}/merchants.csv", "merchants")
