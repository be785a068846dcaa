"""Tests for slugs, embeds and the site build, using synthetic pages with known results."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_rows, rows
from tests.samples import timestamp_at, make_df, write_files
from tests.site_model import SiteModel, path_prefixes
from tests.site_samples import (
    CONTENTS,
    EVENTS_DDL,
    FILES_DDL,
    SITE_DATASETS,
    make_edge_case_site,
    make_file_rows,
)
from tillhouse import cli
from tillhouse.operators import ordering
from tillhouse.plans.site_build import SiteBuild, build_site
from tillhouse.queries.site import site_explorer_tree
from tillhouse.scratch import materialize
from tillhouse.site import search, transclusion
from tillhouse.site.links import (
    link_destinations,
    resolve_links,
    build_unique_name_lookup,
)
from tillhouse.site.navigation import build_explorer_tree
from tillhouse.site.pages import (
    build_page_cards,
    extract_page_metadata,
    parse_files,
    parse_pages,
)
from tillhouse.site.slugs import with_slugs
from tillhouse.site.transclusion import expand_embeds


def make_files_df(spark, contents: dict[str, str | None]):
    return make_df(spark, make_file_rows(contents), FILES_DDL)


def expand(spark, contents: dict[str, str]) -> dict[str, tuple]:
    files = with_slugs(make_files_df(spark, contents))
    return {
        slug: tuple(rest)
        for slug, *rest in rows(expand_embeds(parse_pages(files), files))
    }


def test_slugs_and_ignore_patterns(spark):
    slugs = {
        "guías/_index.md": "guías/index",
        "mi_index.md": "mi_index",
        "a b/¿I&D al 5%?.md": "a-b/¿I-and-D-al-5-percent",
        "/private/web.html": "private/web",
        "foto.md.png": "foto.md.png",
        "a/b.tmp": "a/b.tmp",
    }
    files = make_files_df(spark, dict.fromkeys([*slugs, "b.tmp", "x/y/viejo1/z.md"]))
    assert_rows(
        with_slugs(files, ["*.tmp", "**/viejo?"]).select("path", "slug"), slugs.items()
    )


def test_resolves_links_with_each_strategy(spark):
    paths = ["x/y/page.md", "x/y/index.md", "index.md", "p/q/only.md"]
    name_lookup = build_unique_name_lookup(
        with_slugs(make_files_df(spark, dict.fromkeys(paths)))
    )
    expected = [
        ("only", "only", "x/y/only", "p/q/only"),
        ("../only#part", "only", "x/only", "only"),
        ("index", "index", "x/y/index", "index"),
        ("p/q/", "p/q/index", "x/y/p/q/index", "p/q/index"),
        ("../../../a%20b.md", "a-b", "a-b", "a-b"),
    ]
    links = make_df(
        spark, [("x/y/page", row[0]) for row in expected], "slug string, target string"
    )
    assert_rows(resolve_links(links, name_lookup).drop("slug"), expected)


def test_pages_sections_and_blocks_are_embedded(spark):
    source = "intro\n## Uno\nuno\n```\n# código\n```\n### Más\nmás\n"
    source += "## Uno\notro\n\n- a ^x\n- b\n\nfin\n\n^y"
    cases = {
        "![[corta|alias]]!": "# Título\n\ntexto!",
        "![[fuente#Uno]]": "## Uno\nuno\n```\n# código\n```\n### Más\nmás",
        "<![[fuente#más]]>": "<### Más\nmás>",
        "![[fuente#uno-1]]": "## Uno\notro\n\n- a ^x\n- b\n\nfin\n\n^y",
        "![[fuente#^x]] y ![[fuente#^y]]": "- a y fin",
        "![[#Abajo]]\n# Abajo\naquí": "# Abajo\naquí\n# Abajo\naquí",
    }
    contents = {
        "d/fuente.md": source,
        "corta.md": "---\ntitle: Título\n---\ntexto%%oculto%%\n",
    }
    pages = expand(spark, contents | {f"{n}.md": body for n, body in enumerate(cases)})
    assert [pages[str(n)][0] for n in range(len(cases))] == list(cases.values())
    assert pages["d/fuente"] == (source, 0, 0, 0, 0)


def test_non_embeds_and_unresolved_embeds_are_unchanged(spark):
    non_embeds = "`![[b]]` ![[foto.png]] ![[foto.png|x]] [[b]]\n```\n![[b]]\n```\n"
    missing = "![[nada]] ![[b#nada]] ![[b#^nada]] ![[borrador]]"
    contents = {
        "a.md": non_embeds + missing,
        "b.md": "b",
        "borrador.md": "---\ndraft: true\n---",
    }
    assert expand(spark, contents)["a"] == (non_embeds + missing, 0, 4, 0, 0)


def test_expands_branching_nested_embeds(spark):
    pages = expand(
        spark, {"a.md": "a ![[b]] ![[c]]", "b.md": "b ![[c]]", "c.md": "c ![[nada]]"}
    )
    assert pages["a"] == (
        "a # b\n\nb # c\n\nc ![[nada]] # c\n\nc ![[nada]]",
        3,
        2,
        0,
        2,
    )


def test_deep_embeds_match_recursive_expansion_with_few_materializations(
    spark, monkeypatch
):
    rng = random.Random(5)
    contents = {}
    expected = {}
    writes = []
    for page_id in range(120):
        targets = [page_id - 1] + [
            rng.randint(-1, min(page_id - 1, 5)) for _ in range(page_id % 3)
        ]
        rng.shuffle(targets)
        source = ""
        text = ""
        expanded = 0
        missing = 0
        depth = 0
        for target in map(str, targets):
            prefix, suffix = rng.choice([("", ""), (f"<{page_id}", ""), ("(", ")")])
            rendered = f"![[{target}]]"
            source += prefix + rendered + suffix
            if target in expected:
                inner_text, inner_expanded, inner_missing, _, inner_depth = expected[
                    target
                ]
                rendered, depth = f"# {target}\n\n{inner_text}", max(
                    depth, inner_depth + 1
                )
                expanded = expanded + inner_expanded + 1
                missing = missing + inner_missing
            else:
                missing += 1
            text += prefix + rendered + suffix
        contents[f"{page_id}.md"] = source
        expected[str(page_id)] = (text, expanded, missing, 0, depth)

    def materialize_spy(df):
        writes.append(df)
        return materialize(df)

    monkeypatch.setattr(transclusion, "materialize", materialize_spy)
    assert expand(spark, contents) == expected
    assert len(writes) < 20


def test_embed_expansion_stops_at_cycles(spark):
    contents = {
        "a.md": "a ![[b]] ![[a]]",
        "b.md": "b ![[c]] ![[d]]",
        "c.md": "![[a]]",
        "d.md": "d",
    }
    assert expand(spark, contents)["a"] == (
        "a # b\n\nb ![[c]] # d\n\nd ![[a]]",
        2,
        0,
        2,
        2,
    )


def test_mutual_embeds_expand_only_one_level(spark):
    bodies = {
        n: " ".join(f"![[{other}]]" for other in range(30) if other != n)
        for n in range(30)
    }
    pages = expand(spark, {f"{n}.md": content for n, content in bodies.items()})
    assert {result[1:] for result in pages.values()} == {(29, 0, 29 * 29, 1)}


def test_deeply_nested_front_matter_does_not_affect_other_pages(spark):
    contents = {
        "abierto.md": "---\na: " + "[" * 40_000 + "\n---\n",
        "cerrado.md": "---\na:\n " + "- " * 40_000 + "x\ntitle: Hondo\n---\n",
        "anclas.md": "---\na: {b: &t Ancla, c: &l [x, [y], *t]}\ntitle: *t\ntags: *l\n---\n",
        "suelta.md": "---\ntitle: *nada\n---\n",
        "dos.md": "---\ntitle: a\n...\n--- b\n---\n",
    }
    pages = extract_page_metadata(
        parse_pages(with_slugs(make_files_df(spark, contents)))
    )
    assert_rows(
        pages.select("title", "front_matter", "tags"),
        [
            *[(name, "invalid", []) for name in ("abierto", "suelta", "dos")],
            ("Hondo", "ok", []),
            ("Ancla", "ok", ["x", "Ancla"]),
        ],
    )


def test_builds_page_cards_from_yaml_or_toml_front_matter(spark):
    contents = {
        "a.md": "+++\ntitle = 1.50\ndraft = true\nimage = 'a b.png'\ncssclass = 'X ,y,X'\n"
        "socialDescription = ''\n[extra]\nsocialImage = 'no'\n+++\nTexto.",
        "b.md": "---\nsocialImage: ''\ncover: no\ncssclasses: [7, [no], ~]\n---\nUno. Dos",
        "c.md": "+++\na = " + "[" * 9000 + "\n+++\nRoto",
        "d.md": "---\ncover: data:x\ndescription: Dicho\n---\n",
        "e.md": "+++\n---\n",
    }
    pages = parse_files(with_slugs(make_files_df(spark, contents)), toml=True)
    assert_rows(
        build_page_cards(pages, "https://w.example/"),
        [
            (
                "a",
                "toml",
                "1.50",
                True,
                "",
                "https://w.example/static/a b.png",
                ["X", "y", "X"],
            ),
            (
                "b",
                "yaml",
                "b",
                False,
                "Uno. Dos.",
                "https://w.example/b-og-image.webp",
                ["7"],
            ),
            (
                "c",
                "invalid",
                "c",
                False,
                "Roto.",
                "https://w.example/c-og-image.webp",
                [],
            ),
            ("d", "yaml", "d", False, "Dicho", "data:x", []),
            (
                "e",
                "missing",
                "e",
                False,
                "+++ ---.",
                "https://w.example/e-og-image.webp",
                [],
            ),
        ],
    )


def test_tag_search_tokenizes_only_pages_with_matching_tag(spark, monkeypatch):
    original_postings = search._postings
    tokenized = []

    def postings_spy(documents):
        tokenized.extend(rows(documents.select("slug")))
        return original_postings(documents)

    monkeypatch.setattr(search, "_postings", postings_spy)
    pages = parse_pages(
        with_slugs(make_files_df(spark, {"a.md": "#x uno", "b.md": "#y uno"}))
    )
    hits = search.search_by_tag(
        pages, make_df(spark, [(1, "#x un")], SITE_DATASETS["site_searches"])
    )
    assert rows(hits.select("slug")) == tokenized == [("a",)]


def test_update_resolves_links_only_for_affected_pages(spark, out, monkeypatch):
    contents = {"d/hub.md": "[[0]]", "otra.md": "[[0]]"} | {
        f"{n}.md": "[[hub]]" for n in range(3)
    }
    site = build_site(spark, make_files_df(spark, contents), out)
    resolved = []

    def link_destinations_spy(pages, *args):
        resolved.append([slug for (slug,) in rows(pages.select("slug"))])
        return link_destinations(pages, *args)

    monkeypatch.setattr(
        "tillhouse.plans.site_build.link_destinations", link_destinations_spy
    )
    for event in [
        (1, "change", "d/hub.md"),
        (2, "change", "otra.md"),
        (3, "add", "e/hub.md"),
    ]:
        site.update(
            make_df(
                spark, [(*event, timestamp_at(9 + event[0]), "[[hub]]")], EVENTS_DDL
            )
        )
    assert resolved == [["d/hub"], ["otra"], ["0", "1", "2", "d/hub", "e/hub", "otra"]]
    assert_rows(site.content_index().select("links").distinct(), [(["hub"],)])
    assert [loc for _, loc, *_ in rows(site.feed.read())][:3] == [
        "e/hub",
        "otra",
        "d/hub",
    ]
    assert site.sitemap.read().count() == 6


def test_build_from_directory_matches_reference_model(spark, tmp_path, out):
    contents = {path: content or "" for path, content in CONTENTS.items()}
    contents |= {"_notas/x=1/hoy.md": "[[index]]", "hora 10:30.md": "tarde"}
    cli.main(["site", write_files(tmp_path / "content", contents), out])
    site = SiteBuild(spark, out)
    assert_rows(site.content_index(), SiteModel(make_file_rows(contents)).site_build())
    assert site.sitemap.read().count() == site.content_index().count()
    assert site.feed.read().count() == 10
    assert rows(site.feed.read())[0][:3] == (1, "mapas", "mapas")
    invalid = site.problems.read().filter(F.col("front_matter") == "invalid")
    assert_rows(invalid.select("path"), [("lista.md",), ("roto.md",)])

    build_site(spark, make_files_df(spark, {"sola.md": "sola"}), out)
    assert_rows(site.content_index(), [("sola", "sola.md", "sola", [], [], "sola")])


def test_updates_are_idempotent_and_rewrite_only_affected_files(spark, out):
    datasets = make_edge_case_site()
    site = build_site(spark, make_files_df(spark, CONTENTS), out)
    for _ in range(2):
        site.update(make_df(spark, datasets["site_changes"], EVENTS_DDL))
    assert_rows(
        site.content_index(), SiteModel(*datasets.values()).site_incremental_rebuild()
    )

    files_before = set(Path(site.index.path).rglob("*.json"))
    site.update(
        make_df(
            spark, [(99, "change", "frases.md", timestamp_at(0), "nuevo")], EVENTS_DDL
        )
    )
    assert len(files_before - set(Path(site.index.path).rglob("*.json"))) == 1


def test_late_event_does_not_overwrite_newer_event(spark, out):
    files = make_files_df(spark, {"a.md": "a", "b.md": "b"})
    newer = [
        (3, "delete", "a.md", timestamp_at(0), None),
        (4, "change", "b.md", timestamp_at(0), "nuevo"),
    ]
    older = [
        (1, "change", "a.md", timestamp_at(0), "viejo"),
        (2, "delete", "b.md", timestamp_at(0), None),
    ]
    site = build_site(spark, files, out)
    for events in (newer, older):
        site.update(make_df(spark, events, EVENTS_DDL))
    assert_rows(site.content_index().select("slug", "content"), [("b", "nuevo")])

    site.build(files)
    site.update(make_df(spark, older, EVENTS_DDL))
    assert_rows(site.content_index().select("slug", "content"), [("a", "viejo")])


def test_build_options_apply_to_updates(spark, out):
    header = "---\npublish: true\n---\n"
    contents = {"a/x.md": f"{header}[[y]]", "a/y.md": header, "z.md": "sin marcar"}
    options = {
        "policy": "explicit_publish",
        "strategy": "relative",
        "keep_empty": False,
    }
    site = build_site(spark, make_files_df(spark, contents), out, buckets=3, **options)
    assert_rows(site.content_index().select("slug", "links"), [("a/x", ["a/y"])])

    events = [
        (1, "change", "a/x.md", timestamp_at(0), header),
        (2, "add", "b.md", timestamp_at(0), f"{header}b"),
    ]
    SiteBuild(spark, out, **options).update(make_df(spark, events, EVENTS_DDL))
    assert_rows(site.content_index().select("slug", "links"), [("b", [])])


def test_explorer_lists_folders_first_and_names_in_natural_order(spark):
    paths = [
        "index.md",
        "Zeta.md",
        "árbol.md",
        "b.md",
        "tags/x.md",
        "m/tags.md",
        "z/uno.md",
    ]
    paths += ["m/nota 10.md", "m/Nota 9.md", "m/nota 011.md"]
    contents = dict.fromkeys(paths, "") | {"z/_index.md": "---\ntitle: Ayuda\n---"}
    tree = build_explorer_tree(parse_pages(with_slugs(make_files_df(spark, contents))))
    assert_rows(
        tree.select("parent", "pos", "name", "is_folder", "pages"),
        [
            ("/", 1, "Ayuda", True, 2),
            ("/", 2, "m", True, 4),
            ("/", 3, "árbol", False, 1),
            ("/", 4, "b", False, 1),
            ("/", 5, "Zeta", False, 1),
            ("m", 1, "Nota 9", False, 1),
            ("m", 2, "nota 10", False, 1),
            ("m", 3, "nota 011", False, 1),
            ("z", 1, "uno", False, 1),
        ],
    )


def test_explorer_lists_each_page_and_folder_once(spark, sample_dir, monkeypatch):
    model = SiteModel(rows(pq.read_table(f"{sample_dir}/site_files.parquet")))
    nodes = {
        (folder, True) for slug in model.live for folder in path_prefixes(slug)[:-1]
    }
    nodes |= {
        (slug, False) for slug in model.live if slug.rpartition("/")[2] != "index"
    }
    tree = site_explorer_tree(spark, sample_dir)
    visible_nodes = [node for node in nodes if "tags" not in node[0].split("/")]
    assert_rows(tree.select("node", "is_folder"), visible_nodes)
    monkeypatch.setattr(ordering, "SMALL_GROUP", 0)
    assert_rows(site_explorer_tree(spark, sample_dir), rows(tree))
