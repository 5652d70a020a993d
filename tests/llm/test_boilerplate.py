from geomarts.llm import boilerplate


def pages():
    rows = []
    for i in range(60):
        lines = [f"own {i}", " menu ", "", "shared by all"] if i % 3 else [f"own {i}", "menu", f"own {i}"]
        rows.append((i, "\n".join(lines), "big" if i < 50 else None, i))
    rows += [(100 + i, "menu\nonly here", "small", 0) for i in range(3)]
    rows += [(200, None, "big", 0), (201, "", "big", 0), (202, "menu", "big", 0), (202, "menu", "big", 0), (None, "menu\n", "big", 0)]
    return rows


def brute(rows, ratio, least):
    seen, total = {}, {}
    for _, text, source, _ in rows:
        total[source] = total.get(source, 0) + 1
        for line in {x.strip(" ") for x in (text or "").split("\n")} - {""}:
            seen[source, line] = seen.get((source, line), 0) + 1
    share = {k: n / total[k[0]] for k, n in seen.items()}
    bad = {k for k, n in seen.items() if (n >= least and share[k] > ratio) or (n >= 3 and share[k] > max(ratio, 0.5))}
    out = []
    for doc, text, source, n in rows:
        lines = None if text is None else text.split("\n")
        kept = lines and [x for x in lines if (source, x.strip(" ")) not in bad]
        out.append((doc, text if lines is None else "\n".join(kept), source, n, len(lines or []) - len(kept or [])))
    return out


def test_site_lines_equal_brute_force(spark, monkeypatch):
    rows = pages()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _n bigint")
    want = sorted(brute(rows, 0.5, 5), key=str)
    assert sum(r[-1] for r in want) > 90
    assert [r[1:] for r in want if r[2] == "small"] == [("", "small", 0, 2)] * 3
    assert sorted(map(tuple, boilerplate.without_boilerplate(docs, 0.5, 5).collect()), key=str) == want
    monkeypatch.setattr(boilerplate, "BROADCAST_BYTES", 0)
    again = boilerplate.without_boilerplate(boilerplate.without_boilerplate(docs, 2.0, 5), 0.5, 5)
    assert sorted(map(tuple, again.collect()), key=str) == want
    assert boilerplate.without_boilerplate(docs.limit(0)).count() == 0


def test_columns_named_like_working_columns_stay(spark):
    rows = [(i, f"own {i}\nfooter", "s", i, "a", [i], "x") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _site int, _drop string, _kept array<int>, _Drop_ string")
    got = boilerplate.without_boilerplate(docs)
    assert got.columns == [*docs.columns, "n_lines_removed"]
    assert sorted(map(tuple, got.collect())) == [(i, f"own {i}", "s", i, "a", [i], "x", 1) for i in range(3)]
