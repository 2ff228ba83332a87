"""Output paths for a deployment's jobs."""

from typing import NamedTuple


class Home(NamedTuple):
    """The storage paths shared by the jobs."""

    positions: str
    history: str
    names: str
    dashboard: str
    views: str
    published: str
    report: str
    quarantine: str
    checkpoint: str
    monitors: str

    @classmethod
    def under(cls, base_path: str) -> "Home":
        """Build the default layout, with every path directly under ``base_path``."""
        paths = {name: f"{base_path}/{name}" for name in cls._fields}
        return cls(**paths | {"names": f"{base_path}/names.json"})

    def of_monitor(self, name: str) -> tuple[str, str]:
        """Return the output and checkpoint paths of a stream that monitors the feed or stores."""
        return f"{self.monitors}/{name}", f"{self.monitors}/checkpoints/{name}"
