"""Models, materialisation, the warehouse build and the reports."""
