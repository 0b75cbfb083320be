"""The queries' results stated in plain DuckDB SQL, with no regard for speed. The tests compare the two."""

import re
from importlib.resources import files

# Relations that a statement may use beside the tables: the template of each, and what it is applied to.
_SHARED_RELATIONS = {
    "message_payloads": (
        "decoded_payloads.sql",
        "(SELECT * REPLACE (make_timestamp(epoch_us(msg_timestamp)) AS msg_timestamp),"
        " try(decode(msg_value)) AS payload, octet_length(msg_value) AS payload_size FROM ticket_messages)",
    ),
    "line_payloads": (
        "decoded_payloads.sql",
        "(SELECT *, line_text AS payload, length(line_text) AS payload_size FROM ticket_files)",
    ),
    "ticket_facts": (
        "ticket_facts.sql",
        "(SELECT *, NULL::VARCHAR AS payload_fault FROM tickets)",
    ),
    "message_facts": ("ticket_facts.sql", "message_payloads"),
    "line_facts": ("ticket_facts.sql", "line_payloads"),
    "timed_tickets": ("timed_tickets.sql", "ticket_facts"),
    "timely_messages": ("timely_messages.sql", "message_facts"),
    "clean_sensor_events": ("clean_sensor_events.sql", "sensor_events"),
}


def with_shared_relations(select: str) -> str:
    """`select` as a statement that stands alone, with the shared relations that it uses defined before it."""
    definitions: list[str] = []
    for name, (template, source) in reversed(_SHARED_RELATIONS.items()):
        if re.search(rf"\b{name}\b", " ".join([select, *definitions])):
            body = (
                (files(__package__) / template)
                .read_text("utf-8")
                .replace("source_rows", source)
            )
            definitions.insert(0, f"{name} AS (\n{body})")
    return (
        "WITH "
        + ",\n".join([*definitions, f"result AS (\n{select})"])
        + "\nSELECT * FROM result"
    )


def load_statements() -> dict[str, str]:
    """The statement of each query that has one, by the query's name."""
    return {
        file.name.removesuffix(".sql"): with_shared_relations(file.read_text("utf-8"))
        for area in files(__package__).iterdir()
        if area.is_dir()
        for file in area.iterdir()
        if file.name.endswith(".sql")
    }
