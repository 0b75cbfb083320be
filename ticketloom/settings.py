"""Kafka connection settings and the main job's output path, read from environment variables."""

import os
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

# Maps each setting to its environment variable.
ENV_VARS = {
    "brokers": "KAFKA_BOOTSTRAP_SERVERS",
    "topic": "KAFKA_TOPIC",
    "output_root": "OUTPUT_PATH",
}


@dataclass(frozen=True)
class Settings:
    """Deployment settings. `brokers` is a comma-separated list of host:port pairs."""

    brokers: str = "localhost:9092"
    topic: str = "client_tickets"
    output_root: str = "./data/output/tickets"

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Self:
        """Load settings from the environment, using defaults for unset or empty variables."""
        return cls(
            **{
                field: environment[env_var]
                for field, env_var in ENV_VARS.items()
                if environment.get(env_var)
            }
        )
