"""Connected nodes of graphs that take many rounds."""

from skygrid.operators.clusters import smallest_reachable


def test_size_estimates_do_not_grow_with_the_rounds(spark, capsys):
    """Spark multiplies its estimates in joins; carried from round to round, they fill the driver's memory."""
    links = spark.range(2_000).selectExpr("id AS src", "id + 1 AS dst")
    labels = smallest_reachable(spark.range(2_003).withColumnRenamed("id", "node"), links.union(links.select("dst", "src")))
    assert {(r["node"], r["label"]) for r in labels.collect()} == {(n, 0 if n <= 2_000 else n) for n in range(2_003)}
    labels.explain("cost")
    estimates = [x.split(")")[0].split(",")[0] for x in capsys.readouterr().out.split("sizeInBytes=")[1:]]
    assert estimates
    assert not [x for x in estimates if "E+" in x and int(x.split("E+")[1].split()[0]) > 60]
