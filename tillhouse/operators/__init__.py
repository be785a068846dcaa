"""Domain-agnostic DataFrame operators; keys and rules are passed as arguments."""
