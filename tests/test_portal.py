"""Index links, listing files and the refresh decision on hand-made pages."""
from filingspark.operators import portal as PT

INDEX = ('<div id="pt-portlet-content-1"><table><tr>'
         '<td class="listText"><a href="http://example.com/b1">2014_1</a></td>'
         '<td class="listText"><a href="http://example.com/b1"> 2014_1 </a></td>'
         '<td class="listText"><a href="http://example.com/x">more...</a></td>'
         '<td class="listText"><a>2013_7</a></td><td class="other"><a href="y">2014_9</a></td>'
         '</tr></table></div>')
LISTING = ('<div id="outerTable"><span class="listSubtitle"><a onclick="go(\'http://example.com/f1\');">'
           'Filer.txt 12KB</a></span><span class="listSubtitle"><a>readme.txt</a></span></div>'
           '<span class="listSubtitle"><a onclick="go(\'http://example.com/out\')">Outside.txt</a></span>')


def _pages(spark, rows):
    return spark.createDataFrame(rows, "fetch_id bigint, url string, html string")


def test_index_links(spark):
    links = {tuple(r) for r in PT.index_links(_pages(spark, [(1, "i", INDEX)])).collect()}
    assert links == {("2014_1", "http://example.com/b1"), ("2013_7", "")}


def test_request_list_keeps_ids_exactly(spark):
    ids = spark.createDataFrame([("007",), ("007",), ("",), (None,), (" 7",), ("a*~/é",)], "filerid string")
    got = sorted(tuple(r) for r in PT.filer_requests(ids).collect())
    assert got == [(" 7", PT.SUMMARY_URL + "+7", "cfo/ 7.html"), ("007", PT.SUMMARY_URL + "007", "cfo/007.html"),
                   ("a*~/é", PT.SUMMARY_URL + "a%2A~%2F%C3%A9", "cfo/a*~/é.html")]
