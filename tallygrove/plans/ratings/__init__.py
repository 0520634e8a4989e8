"""Movie rating polarization analysis and audience segmentation."""
