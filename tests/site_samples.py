"""Sample site data covering edge cases. All content, including malformed input, is synthetic."""

from tests.samples import timestamp_at

FILES_DDL = (
    "path string, created_at timestamp, modified_at timestamp, committed_at timestamp, "
    "content string"
)
EVENTS_DDL = (
    "change_id bigint, op string, path string, changed_at timestamp, content string"
)
SITE_DATASETS = {
    "site_files": FILES_DDL,
    "site_changes": EVENTS_DDL,
    "site_searches": "search_id bigint, search_text string",
    "site_notes": FILES_DDL,
}

CONTENTS = {
    "index.md": "---\ntitle: Inicio-web\ntags: [a/b/c, A, a/b/c, 7, '', r&d, [x]]\n---\n"
    "[[único]] [[a/]] [x](a/b/c.md#top) [[index]] [[borrador]] [[viejo]] [[foto.png]] [[nada]]",
    "a/_index.md": "---\ntitle: Sección A\nlastmod: 2026-03-01T10:00:00+02:00\n---\n[[../index]]",
    "a/b/index.md": "[[c]] [[./c]] [[../../../../x]] [[/]] [[.]] [[a//b/./c|]] [[?]]",
    "a/b/c.md": "---\r\ntag: uno , dos,,Tres tres\r\ndate: 2026-02-30\r\n---\r\n# A\r\n## A\r\n",
    "a/c.md": "---\naliases: ['../viejo', ./x/../y, ../../../z, 'r&d?', index]\n"
    "permalink: p q\n---",
    "d/e/f/único.md": "---\nalias: viejo, ,a/_index\npublish: 'true'\ndraft: yes\n---\n[[index]]",
    "borrador.md": "---\ndraft: true\npublish: true\naliases: oculto\n---\n"
    "[[isla]] [[index]] #solo",
    "isla.md": "[[borrador]] [[isla]] [[oculto]] [[private/x]] [[INDEX]]",
    "con espacio.md": "pierde",
    "con-espacio.md": "gana [a](con%20espacio) [b](%C3%BAnico) [c](100%) [d](%FF) "
    "[e](a+b) [f](%-0)",
    "Compras & stock/50% ¿qué?.md": "---\ntitle: ''\ndescription: >\n  dos\n  líneas\n---\nx",
    "web.html": None,
    "foto.png": None,
    "vacío.md": "",
    "nulo.md": None,
    "tags/uno.md": "---\n# solo un comentario\n---\n#uno [[tags/uno]]",
    "roto.md": "---\ntitle: [sin cerrar\ndraft: true\n---\nSigue. aquí.. y más. . nunca",
    "lista.md": "---\n- a\n- b\n---\n. empieza con punto",
    "abierto.md": "---\ntitle: nunca se cierra\n--- \ntexto",
    "mapas.md": "---\ntitle: [a]\ntags: {a: b}\ntag: no\nupdated: ~\n"
    "created: 2026-05-01 08:00:00\n---",
    "código.md": "%%[[no]]\n# no #no%% `[[no]]` [[sí|**Sí**]] `a\n```\n# no\n[[no]] #no\n```\n"
    "> cita #sí/ya, x#no #12/3 #1a/ ##no #ñandú\n- ![[foto.png|f]] ![f](foto.png) ![[isla]] !\n"
    "[w](https://example.org) [m](mailto:a) [[#arriba]] [a](b c) [[]] [[a\nb]] [[x]](y)\n"
    "####### siete\n```\n[[sin cierre]] %% suelto",
    "índice.md": "## Uno\n### *Uno*\n## Uno 1\n## uno\n#### cuatro\n#sin\n"
    "## ¿Qué `tal`?\xa0\n## \n## ",
    "sin índice.md": "---\nenableToc: false\n---\n# a\n# b",
    "largo.md": "😀 palabra " * 60
    + "Fin. "
    + "relleno " * 50
    + "FINAL fino "
    + "cola " * 70,
    "eco.md": "![[índice#Uno]] ![[índice#uno-2]] ![[eco]]\n## Aquí\n![[#Aquí]] ![[código]] ^b\n\n"
    "![[#^b]] ![[vacío]] ![[borrador]]",
    "frases.md": "Una frase corta. " * 20,
    "private/x.md": "[[index]]",
    "privateer/x.md": "[[x]]",
    "a/.oculta/y.md": "[[index]]",
    **{f"serie/{n}.md": f"palabra {'y ' * n}fin [[serie/{n + 1}]]" for n in range(12)},
    **{
        f"muchas/{n}.md": f"---\ntitle: Fin {n}\n---\n#uno fin [[index]]"
        for n in range(12)
    },
}

NOTES = {
    "isla.md": "+++\r\ntitle = 'Tapa'\r\ncover = 'http://x'\r\n+++\r\n![[anillo]] ![[eco#Aquí]]",
    "anillo.md": "---\ncssclasses: a,,B\nimage: i.png\n---\n![[isla]]\n# Sola\n![[frases]]",
    "oculta.md": "+++\ndraft = 'true'\ncssclasses = ['a', 1, ['b']]\n+++",
    "rota.md": "+++\ntitle = sin comillas\n+++\n![[anillo#Sola]] ![[oculta]]",
}

EVENTS = [
    (2, "add", "otro/único.md", "el nombre deja de ser único"),
    (3, "delete", "a/c.md", None),
    (4, "delete", "con-espacio.md", None),
    (6, "change", "isla.md", "---\ndraft: true\n---"),
    (5, "change", "isla.md", "llega tarde"),
    (7, "change", "borrador.md", None),
    (8, "rename", "index.md", "se ignora"),
    (9, "delete", "no existe.md", None),
    (10, "add", "private/y.md", "se ignora"),
    (2, "add", "otro/único.md", "el nombre deja de ser único"),
]

SEARCHES = [
    *(
        "fin",
        "FIN",
        " fin\tpal ",
        "fin fin",
        "y fin",
        "pal",
        "😀",
        "%",
        ".",
        "nada",
        "vac",
    ),
    *(
        None,
        "",
        "  ",
        " #uno",
        "#",
        "# ",
        "#U",
        "#a/b",
        "#uno fin",
        "#Uno fin",
        "#a fin",
        "#solo",
    ),
]


def make_file_rows(contents: dict[str, str | None]) -> list[tuple]:
    return [
        (
            path,
            timestamp_at(n) if n % 2 else None,
            timestamp_at(n % 5),
            timestamp_at(n % 3) if n % 4 else None,
            content,
        )
        for n, (path, content) in enumerate(contents.items())
    ]


def make_edge_case_site() -> dict[str, list[tuple]]:
    return {
        "site_files": make_file_rows(CONTENTS),
        "site_changes": [
            (n, op, path, timestamp_at(n), content) for n, op, path, content in EVENTS
        ],
        "site_searches": list(enumerate(SEARCHES)),
        "site_notes": make_file_rows(NOTES),
    }
