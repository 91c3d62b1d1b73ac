"""All registered jobs, with dashboard filters bound to the values used in the reference SQL."""

from datetime import date
from functools import partial

from tremorlake.dashboard.filters import filter_catalogue
from tremorlake.dashboard.menu import dashboard_run_question
from tremorlake.registry import get_all_jobs

JOBS = get_all_jobs() | {
    "filter_catalogue": partial(
        filter_catalogue,
        countries=["Thirmoplo", "Kríntrefra", "Unknown"],
        years=[2022, 2024],
        mag=(4.5, 7),
        depth_km=(0, 70),
    ),
    "dashboard_filtered_question": partial(
        dashboard_run_question,
        topic="Seismic Pattern & Trends Analysis",
        title="Top 5 countries (Avg Mag - 5Y)",
        countries=[
            *("Thirmoplo", "Quoumlaemath", "Komhourkro", "Zhoulmensoth"),
            *("Samtrorbroth", "Ramnathvouth", "Unknown"),
        ],
        years=[2020, 2021, 2023, 2025],
        mag=(3, 7),
        depth_km=(0, 70),
        parameters={"today": date(2026, 7, 1)},
    ),
}
