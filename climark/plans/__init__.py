"""End-to-end jobs: load, clean, summarise, report, publish and reorganise."""
