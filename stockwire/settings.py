"""Job settings that control a run's reporting scope and results."""

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class Settings:
    """Business parameters shared by all jobs.

    Attributes:
        programme: LIKE pattern for the insurance programme that is reported.
        enrollment: Programme value under which a rebuild enrolls stores.
        run_time: Local timestamp used as the current time. Replaces the system clock to make runs
            reproducible. Defaults to the end of the 2023 reporting year.
        default_software: Software name for tenants that have none configured.
        opening_memo: Memo that marks opening stock in the stock history.
        programme_codes_only: Report a movement once, under its programme code, instead of once
            per code and enrollment.
        force_single_store: Also treat chains as single stores during a rebuild, posting their
            purchases and stock counts to the coded store with the highest id.
        set_direction: Populate `inout_flag` during a rebuild so that rebuilt movements are
            included in stock balances.
    """

    programme: str = "PROG_A%"
    enrollment: str = "PROG_A"
    run_time: datetime = datetime(2024, 1, 1)
    default_software: str = "HOUSE_ERP"
    opening_memo: str = "期初"
    programme_codes_only: bool = False
    force_single_store: bool = False
    set_direction: bool = False


DEFAULT_SETTINGS = Settings()
