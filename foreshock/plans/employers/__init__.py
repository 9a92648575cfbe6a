"""Entity resolution from the employer names on layoff notices to tracked companies."""
