"""A brute-force Python reference model of the site, used to verify the Spark jobs."""

import math
import posixpath
import tomllib
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from urllib.parse import unquote

import regex as re
import yaml

LINK = re.compile(
    r"(?P<bang>!?)(?:\[\[(?P<wiki>[^\[\]|\n]+)(?:\|(?P<alias>[^\[\]\n]*))?\]\]"
    r"|\[(?P<label>[^\[\]\n]*)\]\((?P<url>[^\[\]()\s]+)\))"
)
CODE_OR_EMBED = re.compile(
    r"(?ms)^```.*?(?:\n```[^\n]*|\Z)|`[^`\n]*`|!\[\[(?P<target>[^\[\]|\n]+)(?:\|[^\[\]\n]*)?\]\]"
)
INSTANT = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?"


class TextLoader(yaml.SafeLoader):
    """YAML loader that parses every non-null scalar as a string."""


for kind in ("bool", "int", "float", "timestamp"):
    TextLoader.add_constructor(f"tag:yaml.org,2002:{kind}", TextLoader.construct_scalar)


def url_safe(text: str) -> str:
    sanitized = re.sub(r"\s", "-", text).replace("&", "-and-").replace("%", "-percent")
    return re.sub(r"[?#]", "", sanitized)


def path_to_slug(path: str) -> str:
    base_path = re.sub(r"\.(md|html)$", "", path.removeprefix("/").removesuffix("/"))
    *folders, name = url_safe(base_path).split("/")
    return "/".join([*folders, "index" if name == "_index" else name])


def path_prefixes(path: str) -> list[str]:
    parts = path.split("/")
    return ["/".join(parts[: n + 1]) for n in range(len(parts))]


def make_unique_anchor(heading: str, used_anchors: list[str] = ()) -> str:
    base = re.sub(r"[^\p{L}\p{M}\d _-]", "", heading.lower()).replace(" ", "-")
    candidates = [base, *(f"{base}-{n}" for n in range(1, len(used_anchors) + 1))]
    return next(name for name in candidates if name not in used_anchors)


def decode(target: str) -> str:
    try:
        malformed = re.search(r"%(?![0-9a-fA-F]{2})", target)
        return target if malformed else unquote(target, errors="strict")
    except UnicodeDecodeError:
        return target


@dataclass
class Page:
    path: str
    created_at: datetime | None
    modified_at: datetime
    committed_at: datetime | None
    content: str | None
    toml: bool = False

    def __post_init__(self):
        self.slug = path_to_slug(self.path)
        lines = (self.content or "").replace("\r\n", "\n").split("\n")
        self.status, self.fields = "missing", {}
        self.language = {"---": "yaml", "+++": self.toml and "toml"}.get(lines[0])
        if self.language and lines[0] in lines[1:]:
            end = lines.index(lines[0], 1)
            self._read_fields("".join(f"{line}\n" for line in lines[1:end]))
            lines = lines[end + 1 :]
        self.lines = re.sub(r"(?s)%%.*?%%", "", "\n".join(lines)).split("\n")
        self.title = self.scalar("title") or posixpath.basename(self.path).removesuffix(
            ".md"
        )
        self.draft = self.scalar("draft") == "true"
        self.publish = self.scalar("publish") == "true"
        self.declared = list(
            dict.fromkeys(filter(None, map(url_safe, self.items("tags", "tag"))))
        )
        date_keys = "modified", "lastmod", "updated", "last-modified", "created", "date"
        self.modified = self.time(*date_keys) or self.committed_at or self.modified_at

    def _read_fields(self, frontmatter: str) -> None:
        try:
            if self.language == "toml":
                frontmatter = yaml.safe_dump(tomllib.loads(frontmatter))
            parsed = yaml.load(frontmatter, TextLoader)
        except (yaml.YAMLError, tomllib.TOMLDecodeError):
            parsed = False
        self.status = "ok" if parsed is None or isinstance(parsed, dict) else "invalid"
        if isinstance(parsed, dict):
            self.fields = {
                key: value for key, value in parsed.items() if value is not None
            }

    def scalar(self, key: str) -> str | None:
        value = self.fields.get(key)
        return value if isinstance(value, str) and value else None

    def items(self, key: str, fallback_key: str) -> list[str]:
        return list(filter(None, self.all_items(key, fallback_key)))

    def all_items(self, key: str, fallback_key: str) -> list[str]:
        value = self.fields.get(key, self.fields.get(fallback_key, []))
        if isinstance(value, str):
            value = [item.strip() for item in value.split(",")]
        return (
            [i for i in value if isinstance(i, str)] if isinstance(value, list) else []
        )

    def time(self, *keys: str) -> datetime | None:
        for text in filter(None, map(self.scalar, keys)):
            try:
                timestamp = re.fullmatch(INSTANT, text) and datetime.fromisoformat(text)
            except ValueError:
                continue
            if timestamp:
                return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
        return None

    @cached_property
    def outside_fences(self) -> list[str]:
        unfenced_lines, in_fence = [], False
        for line in self.lines:
            if line.startswith("```"):
                in_fence = not in_fence
            elif not in_fence:
                unfenced_lines.append(line)
        return unfenced_lines

    @cached_property
    def prose(self) -> str:
        return "\n".join(re.sub("`.*?`", "", line) for line in self.outside_fences)

    @cached_property
    def text(self) -> str:
        def get_link_text(link: re.Match) -> str:
            parts = [link["alias"], link["label"], link["wiki"]]
            return (
                "" if link["bang"] else next(part for part in parts if part is not None)
            )

        lines = [
            LINK.sub(get_link_text, line)
            for line in self.lines
            if not line.startswith("```")
        ]
        stripped = " ".join(re.sub(r"^(#{1,6}|>|-) ", "", line) for line in lines)
        return " ".join(re.sub("[*`]", "", stripped).split())

    @cached_property
    def description(self) -> str:
        sentences = []
        for segment in self.text.split(". "):
            sentence = segment if segment.endswith(".") else f"{segment}."
            if not segment or (
                sentences and len(" ".join([*sentences, sentence])) > 150
            ):
                break
            sentences.append(sentence)
        summary = " ".join(sentences)
        return self.scalar("description") or summary[:300] + "..." * (
            len(summary) > 300
        )

    @cached_property
    def inline(self) -> set[str]:
        word = r"[\p{L}\p{M}0-9_-]+"
        matches = re.findall(rf"(?m)(?<=^| )#({word}(?:/{word})*)", self.prose)
        return {tag for tag in matches if tag.strip("0123456789/")}

    @cached_property
    def tags(self) -> set[str]:
        return {*self.declared, *self.inline}

    @cached_property
    def links(self) -> list[tuple[str, str]]:
        links = []
        for link in LINK.finditer(self.prose):
            target = link["wiki"] or link["url"]
            if link["bang"] and (
                link["url"] or target.endswith((".png", ".jpg", ".svg", ".pdf"))
            ):
                links.append((target, "media"))
            elif target.startswith("#"):
                links.append((target, "anchor"))
            else:
                has_scheme = re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", target)
                links.append((target, "external" if has_scheme else "internal"))
        return links

    @cached_property
    def aliases(self) -> set[str]:
        alias_slugs = [
            path_to_slug(f"{alias}.md") for alias in self.items("aliases", "alias")
        ]
        alias_slugs += filter(None, [self.scalar("permalink")])
        return {
            (
                posixpath.normpath(f"/{self.slug}/../{alias}").lstrip("/")
                if alias.startswith(("./", "../"))
                else alias
            )
            for alias in alias_slugs
        }

    def outline(self) -> list[tuple]:
        matches = list(
            filter(None, (re.match("(#{1,3}) (.*)", x) for x in self.outside_fences))
        )
        if len(matches) < 2 or self.scalar("enableToc") == "false":
            return []
        rows = []
        min_level = min(len(match[1]) for match in matches)
        for pos, match in enumerate(matches, 1):
            heading = re.sub("[*`]", "", match[2]).strip()
            anchor = make_unique_anchor(heading, [row[-1] for row in rows])
            rows.append((self.slug, pos, len(match[1]) - min_level, heading, anchor))
        return rows

    def fragment(self, anchor: str) -> str | None:
        """Return the referenced block or section, or the title and body for an empty anchor."""
        if not anchor:
            return "\n".join([f"# {self.title}", "", *self.lines])
        if anchor.startswith("^"):
            blocks = re.split(
                r"\n{2,}+(?!\^)|\n(?=[-*] )", "\n".join(self.outside_fences)
            )
            matches = [
                block.strip() for block in blocks if block.strip().endswith(anchor)
            ]
            return matches[0].removesuffix(anchor) if matches else None
        anchors = []
        section = []
        level = None
        in_fence = False
        for line in self.lines:
            in_fence ^= line.startswith("```")
            if heading := not in_fence and re.match("(#{1,6}) (.*)", line):
                if level and len(heading[1]) <= level:
                    break
                anchors.append(
                    make_unique_anchor(re.sub("[*`]", "", heading[2]).strip(), anchors)
                )
                level = len(heading[1]) if anchors[-1] == anchor else level
            if level:
                section.append(line)
        return "\n".join(section) or None


class SiteModel:
    """Each ``site_*`` method returns the expected rows for the query of the same name."""

    def __init__(
        self, files: list[tuple], changes=(), searches=(), notes=(), toml: bool = False
    ):
        self.files = files
        self.changes = changes
        self.searches = searches
        self.notes = notes
        self.slugs, self.reached = defaultdict(list), {}
        for file in sorted(files, key=lambda file: file[0]):
            parts = file[0].split("/")
            if parts[0] not in ("private", "templates") and not any(
                p[:1] == "." for p in parts
            ):
                self.slugs[path_to_slug(file[0])].append(file)
        deduped_files = [files[-1] for _, files in sorted(self.slugs.items())]
        self.pages = [
            Page(*file, toml) for file in deduped_files if file[0].endswith(".md")
        ]
        self.live = {page.slug: page for page in self.pages if not page.draft}
        self.by_name = defaultdict(list)
        for slug in self.slugs:
            self.by_name[posixpath.basename(slug)].append(slug)

    def resolve(self, page: Page, target: str) -> tuple[str, str, str]:
        path = decode(target.partition("#")[0])
        parts = (path + "index" * path.endswith("/")).split("/")
        name = (
            path_to_slug("/".join(p for p in parts if p not in ("", ".", "..")))
            or "index"
        )
        folder = posixpath.normpath(f"/{page.slug}/.." + "/.." * parts.count(".."))
        is_unique = ".." not in parts and len(self.by_name[name]) == 1
        return (
            name,
            f"{folder}/{name}".lstrip("/"),
            self.by_name[name][0] if is_unique else name,
        )

    def targets(self, page: Page) -> set[str]:
        return {
            self.resolve(page, t)[2] for t, kind in page.links if kind == "internal"
        }

    @cached_property
    def page_edges(self) -> set[tuple[str, str]]:
        return {
            (s, t)
            for s, p in self.live.items()
            for t in self.targets(p)
            if t in self.live
        }

    @cached_property
    def edges(self) -> set[tuple[str, str]]:
        return self.page_edges | {
            (s, f"tags/{t}") for s, p in self.live.items() for t in p.tags
        }

    @cached_property
    def nodes(self) -> set[str]:
        return {*self.live, *(dst for _, dst in self.edges)}

    @cached_property
    def newest_first(self) -> list[Page]:
        return sorted(
            self.live.values(), key=lambda p: (-p.modified.timestamp(), p.slug)
        )

    def find(self, text: str, pages: list[Page]) -> list[tuple]:
        terms, hits = text.lower().split(), {}
        for field, attribute in [("title", "title"), ("content", "text")]:
            matches = []
            for page in pages:
                line = "".join(
                    f" {word}" for word in getattr(page, attribute).lower().split()
                )
                if terms and all(f" {term}" in line for term in terms):
                    matches.append(
                        (line[: line.index(f" {terms[0]}")].count(" "), page.slug)
                    )
            for _, slug in sorted(matches)[:8]:
                hits.setdefault(slug, field)
        return [(pos, *hit) for pos, hit in enumerate(hits.items(), 1)]

    def site_file_slugs(self):
        return [
            (s, f[-1][0], len(f), f[-1][0].endswith(".md"))
            for s, f in self.slugs.items()
        ]

    def site_page_metadata(self):
        return [
            (
                p.slug,
                p.status,
                p.title,
                p.scalar("description"),
                p.declared,
                p.draft,
                p.publish,
            )
            for p in self.pages
        ]

    def site_page_dates(self):
        for p in self.pages:
            created = p.time("created", "date") or p.created_at
            yield p.slug, created, p.modified, p.time(
                "published", "publishDate", "date"
            )

    def site_published_pages(self):
        yield from (("remove_drafts", p.slug, p.title) for p in self.live.values())
        yield from (
            ("explicit_publish", p.slug, p.title) for p in self.pages if p.publish
        )

    def site_page_text(self):
        for p in self.pages:
            yield p.slug, p.text, len(p.text.split()), math.ceil(
                len(p.text.split()) / 200
            )

    def site_page_summaries(self):
        return [
            (p.slug, p.description, bool(p.scalar("description"))) for p in self.pages
        ]

    def site_page_outline(self):
        return [row for page in self.pages for row in page.outline()]

    def site_page_tags(self):
        return [
            (p.slug, t, t in p.declared, t in p.inline)
            for p in self.pages
            for t in p.tags
        ]

    def site_alias_redirects(self):
        redirects = [
            (alias, slug) for slug, page in self.live.items() for alias in page.aliases
        ]
        counts = Counter(alias for alias, _ in redirects)
        return [
            (alias, slug, counts[alias], alias in self.live)
            for alias, slug in redirects
        ]

    def wanted(self, page: Page, match: re.Match) -> tuple[str, str] | None:
        """Resolve an embed to its (slug, anchor), or return None for code and media."""
        target = match["target"]
        if not target or target.endswith((".png", ".jpg", ".svg", ".pdf")):
            return None
        slug = page.slug if target.startswith("#") else self.resolve(page, target)[2]
        raw_anchor = target.rpartition("#")[2].strip() if "#" in target else ""
        return slug, (
            raw_anchor if raw_anchor.startswith("^") else make_unique_anchor(raw_anchor)
        )

    def fragment(self, slug: str, anchor: str) -> str | None:
        return self.live[slug].fragment(anchor) if slug in self.live else None

    def reachable(self, start: tuple[str, str]) -> set[tuple[str, str]]:
        if start not in self.reached:
            queue = [start]
            for slug, anchor in queue:
                embeds = CODE_OR_EMBED.finditer(
                    (self.fragment(slug, anchor) or "").strip()
                )
                queue += {self.wanted(self.live[slug], match) for match in embeds} - {
                    None,
                    *queue,
                }
            self.reached[start] = set(queue)
        return self.reached[start]

    def expand(
        self, page: Page, source: str, stack: list[tuple], counts: Counter
    ) -> str:
        def expand_embed(match: re.Match) -> str:
            if not (target := self.wanted(page, match)):
                return match[0]
            text = self.fragment(*target)
            circular = (
                stack[-1] in self.reachable(target)
                if stack
                else target == (page.slug, "")
            )
            if circular or text is None:
                counts["missing" if text is None else "circular"] += 1
                return match[0]
            counts["expanded"] += 1
            counts["depth"] = max(counts["depth"], len(stack) + 1)
            return self.expand(
                self.live[target[0]], text.strip(), [*stack, target], counts
            )

        return CODE_OR_EMBED.sub(expand_embed, source)

    def site_transclusion(self):
        for slug, page in self.live.items():
            counts = Counter(expanded=0, missing=0, circular=0, depth=0)
            content = self.expand(page, "\n".join(page.lines), [], counts)
            yield slug, content, *counts.values()

    @cached_property
    def with_notes(self) -> "SiteModel":
        files = {file[0]: file for file in [*self.files, *self.notes]}
        return SiteModel(list(files.values()), toml=True)

    def site_note_embeds(self):
        return self.with_notes.site_transclusion()

    def site_page_cards(self):
        for p in self.with_notes.pages:
            scalars = {
                key: value for key, value in p.fields.items() if isinstance(value, str)
            }
            image = scalars.get(
                "socialImage", scalars.get("image", scalars.get("cover"))
            )
            if not image:
                image = f"https://docs.example/{p.slug}-og-image.webp"
            elif not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", image):
                image = f"https://docs.example/static/{image}"
            status = p.language if p.status == "ok" else p.status
            description = scalars.get("socialDescription", p.description)
            classes = p.all_items("cssclasses", "cssclass")
            yield p.slug, status, p.title, p.draft, description, image, classes

    def site_link_extraction(self):
        return [
            (p.slug, pos, *link)
            for p in self.pages
            for pos, link in enumerate(p.links, 1)
        ]

    def site_link_resolution(self):
        return {
            (page.slug, target, *self.resolve(page, target))
            for page in self.pages
            for target, kind in page.links
            if kind == "internal"
        }

    def site_broken_links(self):
        drafts = {page.slug for page in self.pages if page.draft}
        valid_targets = (set(self.slugs) - drafts) | {
            row[0] for row in self.site_alias_redirects()
        }
        return [
            (slug, target, "draft" if target in drafts else "missing")
            for slug, page in self.live.items()
            for target in self.targets(page) - valid_targets
        ]

    def site_backlinks(self):
        counts = Counter(dst for _, dst in self.page_edges)
        return [
            (dst, src, self.live[src].title, counts[dst])
            for src, dst in self.page_edges
        ]

    def site_link_graph(self):
        out_deg = Counter(s for s, _ in self.edges)
        in_deg = Counter(d for _, d in self.edges)
        degree = Counter(node for edge in self.edges for node in set(edge))
        for node in self.nodes:
            kind = "page" if node in self.live else "tag"
            yield node, kind, out_deg[node], in_deg[node], degree[node]

    def site_local_graphs(self):
        adjacency = build_adjacency(self.edges)
        for slug in self.live:
            nodes = adjacency[slug] | {slug}
            edge_count = sum((a, b) in self.edges for a in nodes for b in nodes)
            yield slug, len(nodes), sum(
                node not in self.live for node in nodes
            ), edge_count

    def site_hops_from_home(self):
        distances = shortest_distances(build_adjacency(self.edges), ["index"])
        return [(node, distances.get(node)) for node in self.nodes]

    def site_neighbourhood(self):
        nearby_nodes = {
            node for node, hops in self.site_hops_from_home() if hops in (0, 1, 2)
        }
        return [edge for edge in self.edges if set(edge) <= nearby_nodes]

    def site_link_components(self):
        return components(self.live, self.page_edges)

    def site_tag_index(self):
        pages_by_tag = defaultdict(list)
        for page in self.newest_first:
            for tag in {prefix for tag in page.tags for prefix in path_prefixes(tag)}:
                pages_by_tag[tag].append(page)
        return [
            (tag, pos, page.slug, page.title, len(pages))
            for tag, pages in pages_by_tag.items()
            for pos, page in enumerate(pages[:10], 1)
        ]

    def site_folder_index(self):
        folders = {prefix for slug in self.live for prefix in path_prefixes(slug)[:-1]}
        children = defaultdict(list)
        for child, is_folder in [
            *((f, True) for f in folders),
            *((s, False) for s in self.live),
        ]:
            if is_folder or not child.endswith("/index"):
                children[posixpath.dirname(child)].append((child, is_folder))

        def get_mtime(child: str, is_folder: bool) -> datetime | None:
            page = self.live.get(f"{child}/index" if is_folder else child)
            return page and page.modified

        def build_entry(child: str, is_folder: bool) -> tuple:
            child_mtimes = filter(None, (get_mtime(*item) for item in children[child]))
            return (
                child,
                is_folder,
                get_mtime(child, is_folder) or max(child_mtimes, default=None),
            )

        for folder in folders:
            entries = [build_entry(*item) for item in children[folder]]
            entries.sort(
                key=lambda e: (not e[1], -e[2].timestamp() if e[2] else math.inf, e[0])
            )
            yield from ((folder, pos, *item) for pos, item in enumerate(entries, 1))

    def site_breadcrumbs(self):
        for slug, page in self.live.items():
            crumbs = [("/", "Home")]
            for folder, raw_name in zip(path_prefixes(slug)[:-1], page.path.split("/")):
                index = self.live.get(f"{folder}/index")
                has_title = index and index.title != "index"
                crumbs.append((folder, index.title if has_title else raw_name))
            if posixpath.basename(slug) != "index":
                crumbs.append((slug, page.title))
            for depth, (crumb, name) in enumerate(crumbs):
                yield slug, depth, crumb, name.replace("-", " ")

    def site_recent_pages(self):
        recent_pages = enumerate(self.newest_first[:10], 1)
        return [
            (pos, p.slug, p.title, p.modified, p.description) for pos, p in recent_pages
        ]

    def site_search(self):
        return [
            (search_id, *hit)
            for search_id, text in self.searches
            if text and not text.startswith("#")
            for hit in self.find(text, list(self.live.values()))
        ]

    def site_tag_search(self):
        for search_id, text in self.searches:
            if not text or not text.startswith("#") or not text[1:].strip():
                continue
            tag, _, query = text[1:].strip().partition(" ")
            if query:
                hits = self.find(
                    query, [page for page in self.live.values() if tag in page.tags]
                )
            else:
                slugs = [
                    slug
                    for slug, page in self.live.items()
                    if any(
                        page_tag.lower().startswith(tag.lower())
                        for page_tag in page.tags
                    )
                ]
                hits = [(pos, slug, "tags") for pos, slug in enumerate(slugs[:8], 1)]
            yield from ((search_id, *hit) for hit in hits)

    def site_search_snippets(self):
        for search_id, _, slug, _ in self.site_search():
            terms = tuple(dict(self.searches)[search_id].lower().split())
            words = self.live[slug].text.split()
            hits = [word.lower().startswith(terms) for word in words]
            count, start = max(
                (sum(hits[n : n + 30]), n) for n in range(max(len(words) - 29, 1))
            )
            offset = max(start - 30, 0)
            excerpt = " ".join(words[offset : offset + 60])
            snippet = (
                "..." * (offset > 0) + excerpt + "..." * (offset + 60 < len(words))
            )
            yield search_id, slug, start, count, snippet

    def site_build(self):
        for slug, page in self.live.items():
            links = {
                re.sub("(^|/)index$", "/", target) for target in self.targets(page)
            }
            yield slug, page.path, page.title, sorted(links), sorted(
                page.tags
            ), page.text

    def site_incremental_rebuild(self):
        files = {file[0]: file for file in self.files}
        for _, op, path, changed_at, content in sorted(
            self.changes, key=lambda change: change[0]
        ):
            if op == "delete":
                files.pop(path, None)
            elif op in ("add", "change"):
                files[path] = (path, None, changed_at, None, content)
        return SiteModel(list(files.values())).site_build()


def build_adjacency(edges) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return adjacency


def shortest_distances(
    adjacency: dict[str, set[str]], sources: list[str]
) -> dict[str, int]:
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def components(nodes, edges) -> list[tuple]:
    adjacency, component_by_node = build_adjacency(edges), {}
    for node in nodes:
        if node not in component_by_node:
            component = shortest_distances(adjacency, [node])
            component_by_node |= dict.fromkeys(
                component, (min(component), len(component))
            )
    return [(node, *component_by_node[node]) for node in nodes]
