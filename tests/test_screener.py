
from candela.operators import screener as scr
from candela.schemas import SCREENER_SCHEMA
from candela.sources.screener import read_screener_csv, screener_scan


def _screener(spark, rows):
    full = [(i + 2, *r) for i, r in enumerate(rows)]
    return screener_scan(spark.createDataFrame(full, SCREENER_SCHEMA))


def _row(symbol="600519.SH", name="贵州茅台", price="1688.5", rsi="32.68", pe="19.82", pb="7.45", roe="0.28",
         dd="-0.35", ts="6.5", fs="9", tot="15.5", tr="['上升通道', '放量']", fr="['高毛利']"):
    return (symbol, name, price, rsi, pe, pb, roe, dd, ts, fs, tot, tr, fr)


def test_sample_row_grades(spark):
    report = scr.screener_report(_screener(spark, [_row()])).collect()[0]
    assert (report.rsi_signal, report.pe_signal, report.pb_signal, report.roe_signal, report.drawdown_signal) == (
        "中性", "合理", "偏高", "优秀", "中度回撤"
    )
    assert report.technical == ["上升通道", "放量"]


def test_band_edges_are_strict(spark):
    scan = _screener(spark, [_row(rsi="70", pe="25", pb="3"), _row(rsi="30", pe="15", pb="1.5")])
    rsi = [r.rsi_signal for r in scr.rsi_band(scan).orderBy("line_no").collect()]
    vals = [(r.pe_signal, r.pb_signal) for r in scr.valuation_bands(scan).orderBy("line_no").collect()]
    assert rsi == ["中性", "中性"]
    assert vals == [("合理", "正常"), ("合理", "正常")]


def test_missing_and_unit_numbers(spark):
    scan = _screener(spark, [_row(rsi=None, pe="19.8x", pb=" 7.5", roe="N/A", dd="--"),
                             _row(rsi="NaN", pe="-3", pb="", roe="", dd="-0.5")])
    rows = scan.orderBy("line_no").collect()
    assert (rows[0].rsi, rows[0].pe_ratio, rows[0].pb_ratio, rows[0].roe) == (0.0, 19.8, 7.5, 0.0)
    assert rows[1].rsi == 0.0 and rows[1].pe_ratio == -3.0
    bands = scr.rsi_band(scan).orderBy("line_no").collect()
    assert bands[0].rsi_signal == "超卖" and bands[0].rsi_advice == "考虑买入"
    q = scr.quality_bands(scan).orderBy("line_no").collect()
    assert q[1].drawdown_signal == "中度回撤"


def test_reason_lists(spark):
    scan = _screener(spark, [_row(tr="['a', 'b']", fr=""), _row(tr="a,b", fr="[]"), _row(tr=None, fr="　x ,  y　")])
    items = scr.reason_items(scan).orderBy("line_no", "kind", "pos").collect()
    got = [(r.line_no, r.kind, r.pos, r.item) for r in items]
    assert got == [
        (2, "fundamental", 0, ""), (2, "technical", 0, "a"), (2, "technical", 1, "b"),
        (3, "fundamental", 0, ""), (3, "technical", 0, "a"), (3, "technical", 1, "b"),
        (4, "fundamental", 0, "x"), (4, "fundamental", 1, "y"), (4, "technical", 0, ""),
    ]


def test_display_values_round_the_exact_binary_value(spark):
    scan = _screener(spark, [_row(price="1.005", rsi="0.125", pe="2.675", pb="-1.005", roe="0.28", dd="-0.35", ts="6.5", fs="9", tot="15.5")])
    r = scr.display_values(scan).collect()[0]
    assert (r.price_text, r.rsi_text, r.pe_text, r.pb_text) == ("¥1.00", "0.13", "2.67", "-1.00")
    assert (r.roe_text, r.drawdown_text) == ("28.00%", "-35.00%")
    assert (r.technical_text, r.fundamental_text, r.total_text) == ("6.5/10", "9/10", "15.5/20")


def test_lookup_and_comparisons(spark):
    scan = _screener(spark, [_row(symbol="A", name="长名字的公司"), _row(symbol="B", name="短"), _row(symbol="B", name=None)])
    assert scr.stock_lookup(scan).collect()[0].symbol == "A"
    assert scr.stock_lookup(scan, "B").collect()[0].line_no == 3
    assert scr.stock_lookup(scan, "Z").count() == 0
    names = [r.short_name for r in scr.score_comparison(scan).orderBy("line_no").collect()]
    assert names == ["长名字的", "短", None]
    lines = scr.rsi_comparison(scan).select("overbought_line", "oversold_line").distinct().collect()
    assert [(r.overbought_line, r.oversold_line) for r in lines] == [(70.0, 30.0)]


def test_csv_export_keeps_quoted_commas(spark, tmp_path):
    path = tmp_path / "screener.csv"
    header = "symbol,name,current_price,rsi,pe_ratio,pb_ratio,roe,max_drawdown,technical_score,fundamental_score,total_score,technical_reasons,fundamental_reasons"
    path.write_text(header + '\n600519.SH,贵州茅台,1688.5,32.68,19.82,7.45,0.28,-0.35,6.5,9,15.5,"[\'a\', \'b\']","x,y"\n', encoding="utf-8")
    scan = screener_scan(read_screener_csv(spark, str(path)))
    row = scan.collect()[0]
    assert row.technical_reasons == "['a', 'b']" and row.fundamental_reasons == "x,y" and row.rsi == 32.68
