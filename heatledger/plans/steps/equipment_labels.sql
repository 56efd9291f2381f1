SELECT id AS equipment_id,
       facility_name || ' > ' || equipment_path AS full_equipment_name,
       replace(full_equipment_name, ' > ', '<br>') AS display_name,
       equipment_path.replace(' > ' || name, '').replace(' >', ' -') AS full_folder_name,
       if(contains(equipment_type_name, 'двигатель'), 'MOTOR', 'PANEL') AS is_panel
FROM equipment
