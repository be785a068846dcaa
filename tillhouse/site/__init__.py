"""The documentation site as tables: pages, links, graph, navigation and search."""
