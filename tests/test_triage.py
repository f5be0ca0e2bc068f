"""Page classification and the worklist.  Page contents and URLs are made up for the tests."""

from gridlabels.operators import triage as T

PROBE_DDL = "url string, http_status int, error string, html string"


def test_classification_and_endpoints(spark):
    pages = [("u1", 200, None, "<div>StormCenter</div> arcgis"),
             ("u2", 200, None, 'x https://h.example/FeatureServer/0 y "https://h.example/FeatureServer/0"'),
             ("u3", 200, None, "<script src='https://static.KUBRA.io/a.js'></script>"),
             ("u4", 200, None, "see https://h.example/MapServer/1 more https://other.example/x"),
             ("u5", 404, None, "kubra"), ("u6", None, "timeout", None)]
    got = {r.url: (r.platform, r.confidence, r.endpoints)
           for r in T.classify(spark.createDataFrame(pages, PROBE_DDL)).collect()}
    assert got == {
        "u1": ("kubra", "low", []),
        "u2": ("arcgis", "medium", ["https://h.example/FeatureServer/0"]),
        "u3": ("kubra", "medium", ["https://static.KUBRA.io/a.js"]),
        "u4": ("arcgis", "medium", ["https://h.example/MapServer/1"]),
        "u5": ("unknown", "low", []), "u6": ("unknown", "low", [])}
