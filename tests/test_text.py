from pyspark.sql import functions as F

from gridlabels.functions.text import county_name_key, pad_code, state_fp_of


def test_county_name_key_rules(spark):
    names = ["St. Lucie", "Saint Lucie County", "De Soto", "Hillsborough",
             "Juneau City and Borough", "Doña Ana", "Sainte Marie", "STE. GENEVIEVE", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(county_name_key("name")).collect()]
    assert got == ["stlucie", "stlucie", "desoto", "hills", "juneaucityand", "doaana",
                   "saintemarie", "stgenevieve", None]


def test_state_codes(spark):
    df = spark.createDataFrame([(s,) for s in [" fl ", "12", "ZZ", "1", "pr", "\tdc\n", None]],
                               "s string")
    got = [r[0] for r in df.select(state_fp_of("s")).collect()]
    assert got == ["12", "12", None, "01", "72", "11", None]


def test_pad_code_never_truncates(spark):
    df = spark.createDataFrame([("1001",), ("01001",), ("1234567",), ("",)], "c string")
    assert [r[0] for r in df.select(pad_code("c", 5)).collect()] == ["01001", "01001", "1234567", "00000"]
